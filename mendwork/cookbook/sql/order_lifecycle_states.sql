SELECT ordem, aber, lib, lib_cnpa, lib_conf, ente, ence FROM ${classified_orders}
