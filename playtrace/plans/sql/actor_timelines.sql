SELECT role, ts_ms, code, payload, line_id, slot,
    CAST(row_number() OVER (PARTITION BY role ORDER BY ts_ms, line_id, slot) AS INT) AS position
FROM events
