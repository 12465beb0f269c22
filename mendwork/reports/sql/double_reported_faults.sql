WITH reports AS (
    SELECT nota, equipamento, data_criacao,
        list_distinct(regexp_extract_all(strip_accents(lower(texto_breve)), '[\pL\pN]+')) AS words
    FROM notifications
    WHERE data_criacao IS NOT NULL AND trim(equipamento, ' ') <> '' AND len(words) > 0
),
pairs AS (
    SELECT
        later.nota,
        earlier.nota AS first_nota,
        earlier.data_criacao AS first_time,
        len(list_intersect(later.words, earlier.words)) AS shared,
        len(later.words) + len(earlier.words) - shared AS combined
    FROM reports later
    JOIN reports earlier USING (equipamento)
    WHERE earlier.data_criacao >= later.data_criacao - INTERVAL 168 HOUR
        AND (earlier.data_criacao, earlier.nota) < (later.data_criacao, later.nota)
)
SELECT nota, first_nota, shared / combined AS word_overlap
FROM pairs
WHERE 10 * shared >= 7 * combined
QUALIFY row_number() OVER (PARTITION BY nota ORDER BY first_time, first_nota) = 1
