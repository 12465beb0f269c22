WITH texts AS (
    SELECT numero_objeto, TRUE AS is_short, NULL AS line_number, texto_breve_medida AS body
    FROM tasks
    UNION ALL
    SELECT numero_objeto, FALSE, telo_qn_linha, telo_tx_linha
    FROM tasks
    JOIN task_text ON replace(telo_cd_objeto, ' ', '') = replace(numero_objeto, ' ', '')
),
words AS (
    SELECT DISTINCT numero_objeto, is_short, line_number,
        unnest(regexp_extract_all(strip_accents(lower(body)), '[\pL\pN]+')) AS term
    FROM texts
)
SELECT numero_objeto, term, bool_or(is_short) AS in_short_text,
    count(*) FILTER (NOT is_short) AS matching_lines
FROM words
WHERE term IN ('corrosao', 'trinca', 'vazamento')
GROUP BY numero_objeto, term
