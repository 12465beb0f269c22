SELECT ordem, coalesce(data_ente, data_ence) AS closed_at FROM work_orders
