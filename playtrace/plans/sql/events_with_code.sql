SELECT role, ts_ms, payload, line_id, slot, instance_id, is_first FROM entries
