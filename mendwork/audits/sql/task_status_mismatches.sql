WITH checks AS (
    SELECT DISTINCT
        numero_objeto,
        unnest(['PH', 'MSUC', 'ELIM', 'CANC']) AS code,
        string_split(texto_status_sistema || ' ' || texto_status_usuario, ' ') AS pieces
    FROM tasks
    WHERE pieces IS NOT NULL
),
latest AS (
    SELECT replace(object_key, ' ', '') AS spaceless, code, changed_at, is_set
    FROM ${status_changes}
    QUALIFY rank() OVER (PARTITION BY spaceless, code ORDER BY changed_at DESC) = 1
)
SELECT
    numero_objeto,
    checks.code,
    bool_or(list_contains(pieces, checks.code)) AS in_status,
    bool_and(is_set) IS TRUE AS in_history,
    max(changed_at) AS last_change
FROM checks
LEFT JOIN latest ON spaceless = replace(numero_objeto, ' ', '') AND latest.code = checks.code
GROUP BY numero_objeto, checks.code
HAVING in_status <> in_history
