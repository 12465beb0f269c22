SELECT
    nome_tabela,
    site,
    count(*) AS extracted,
    count(*) FILTER (change_action = 'insert') AS to_insert,
    count(*) FILTER (change_action = 'update') AS to_update,
    count(*) FILTER (change_action = 'rejected') AS rejected
FROM ${pending_changes}
GROUP BY nome_tabela, site
