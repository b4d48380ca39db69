SELECT line_id, line, ts_text, code, channel, payload, ts_err, code_err, payload_err FROM parsed_err
