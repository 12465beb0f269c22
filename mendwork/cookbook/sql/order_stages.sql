SELECT ordem, sit_ordem FROM ${classified_orders}
