SELECT
    numero_objeto,
    numero_ordem_manuntecao IS NULL AS is_null,
    regexp_matches(numero_ordem_manuntecao, '[^ ]') IS NOT TRUE AS is_blank,
    regexp_matches(numero_ordem_manuntecao, '[^ ]') AS is_filled
FROM tasks
