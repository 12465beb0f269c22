SELECT *, count(*) AS row_count FROM ${pending_changes} GROUP BY ALL
