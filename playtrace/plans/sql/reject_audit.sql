SELECT dump, line_id, slot, text FROM dumps
