SELECT stream, role, segment_no, mark, events, start_ms, end_ms, span_ms FROM seg_sizes
