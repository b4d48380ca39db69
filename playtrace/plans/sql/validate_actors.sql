SELECT line_id, slot, role, role_err, line, ts_text, code, payload, ts_err, code_err, payload_err FROM records
