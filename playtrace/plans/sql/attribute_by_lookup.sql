SELECT line_id, slot, code, field_index, candidate, cand_err FROM lookup_cands
