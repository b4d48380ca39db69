SELECT role, kind, ts_ms, instance_id, line_id, slot FROM transitions
