SELECT role, ts_ms, code, payload, line_id, slot, is_team FROM tagged
