SELECT line_id, line FROM lines
