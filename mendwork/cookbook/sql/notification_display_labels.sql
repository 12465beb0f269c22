SELECT nota, descricao, cod_resp, cod_ct_resp, status FROM ${classified_notifications}
