SELECT store_file, role, mark, seq_no,
    TRY_CAST(split_part(seq, '@', 1) AS BIGINT) AS ts_ms,
    CASE WHEN strpos(seq, '@') > 0 THEN split_part(seq, '@', 2) END AS code,
    CASE WHEN regexp_matches(seq, '^[^@]*@[^@]*@') THEN regexp_extract(seq, '^[^@]*@[^@]*@(.*)$', 1) END AS payload
FROM stored_events
