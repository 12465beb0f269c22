SELECT CAST(code AS VARCHAR) AS site FROM range(900000, 900024) AS codes(code)
