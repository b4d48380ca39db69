SELECT field, err, count(*) AS n FROM (
    SELECT 'actor' AS field, role_err AS err FROM records WHERE role_err IS NOT NULL
    UNION ALL SELECT 'timestamp', ts_err FROM records WHERE ts_err IS NOT NULL
    UNION ALL SELECT 'code', code_err FROM records WHERE code_err IS NOT NULL
    UNION ALL SELECT 'payload', payload_err FROM records WHERE payload_err IS NOT NULL
) GROUP BY field, err
