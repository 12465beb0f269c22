SELECT left(local_instalacao, 6) AS cod_plat, sit_ordem, count(*) AS order_rows
FROM ${classified_orders}
GROUP BY cod_plat, sit_ordem
