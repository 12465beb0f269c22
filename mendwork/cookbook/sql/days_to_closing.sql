SELECT nota, nova_data_ence AS closed_at,
    CAST(CAST(closed_at AS DATE) - CAST(data_criacao AS DATE) AS INTEGER) AS days_open
FROM ${classified_notifications}
