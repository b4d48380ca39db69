SELECT role, ts_ms, code, payload, line_id, slot FROM events
