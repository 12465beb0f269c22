-- Every task row with the texts that the task report shows for it.
SELECT
    *,
    concat(numero_nota, '-', trim(numero_interno_parte, ' '), '-', numero_medida) AS nota_nr,
    concat('Med: ', trim(texto_breve_medida, ' '), ' ') AS heading,
    concat(codigo_parceiro_responsavel, '-', codigo_centro_sap_localizacao) AS cod_resp,
    concat(texto_status_sistema, ' ', texto_status_usuario) AS status
FROM tasks
