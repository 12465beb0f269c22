SELECT
    medida_numero_objeto AS numero_objeto,
    concat('Med: ', trim(medida_texto_breve_medida, ' '), ' ', trim(txt_longo_telo_tx_linha, ' '))
        AS descricao
FROM ${view_task_detail}
