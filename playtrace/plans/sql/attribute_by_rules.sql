SELECT line_id, slot, code, candidate, cand_err FROM rule_cands
