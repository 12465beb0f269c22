SELECT ordem, cod_resp, s AS status_ordem FROM ${classified_orders}
