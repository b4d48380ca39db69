SELECT role, pair_no, start_ms, end_ms FROM intervals
