SELECT role, ts_ms, code, payload, line_id, slot, segment_no, mark FROM grade_ev
