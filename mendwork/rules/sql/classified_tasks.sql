-- Every distinct task with its stage and backlog flags.
WITH packed AS (
    SELECT DISTINCT *, texto_status_sistema || ' ' || texto_status_usuario AS s FROM tasks
),
outcomes AS (
    SELECT
        *,
        CASE
            WHEN s IS NULL THEN 'none'
            WHEN regexp_matches(s, 'CANC|ELIM|MREL') THEN 'cancelled'
            WHEN contains(s, 'MSUC') THEN 'settled'
            ELSE 'pending'
        END AS outcome
    FROM packed
)
SELECT
    numero_objeto,
    CASE
        WHEN contains(s, 'SSUC') THEN '7 - SSUC'
        WHEN regexp_matches(s, 'CANC|ELIM') THEN '6 - ELIMINADA'
        WHEN contains(s, 'MSUC') THEN '5 - QUITADA/ENCERADA'
        WHEN contains(s, 'MEDE') THEN '4 - MEDE - AG. QUITAR/ENCERRAR'
        WHEN contains(s, 'RECB') AND numero_ordem_manuntecao IS NOT NULL THEN if(
            trim(numero_ordem_manuntecao, ' ') = '', '3 - TRIADA/GERAR ORDEM', '4 - ORDEM GERADA'
        )
        WHEN regexp_matches(s, 'INIT|CTEC') THEN '1 - RTI NOVA - AGUARD APROV PH'
        WHEN contains(s, 'PH') THEN '2 - APROV PH/AGUARD LIB DA OP'
        ELSE 'Verificar'
    END AS sit_medida,
    CAST(outcome = 'pending' AS INTEGER) AS pend,
    CAST(outcome = 'settled' AS INTEGER) AS quit,
    CAST(outcome = 'cancelled' AS INTEGER) AS canc
FROM outcomes
