SELECT code, field_index FROM motion_lookup
