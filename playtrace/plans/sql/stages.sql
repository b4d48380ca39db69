-- Shared stages of the job in DuckDB SQL, over the tables game_log, motion_lookup
-- and segment_store. A CTE "params(literal)" is placed before these stages.
-- Field lists drop trailing empty fields: a trailing run of separators is cut
-- when it consists of whole separators only.
lines AS (
    SELECT line_id, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
    FROM game_log
),
raw_parts AS (
    SELECT line_id, line,
        regexp_extract(line, '^2016-[0-9][0-9]-[0-9][0-9] [0-9][0-9]:[0-9][0-9]:[0-9][0-9]', 0) AS raw_ts,
        regexp_extract(line, '(?s)INFO\|[A-Z]{1,10}\|\[[0-9]{7}\].*', 0) AS hdr
    FROM lines
),
parsed AS (
    SELECT line_id, line,
        CASE WHEN raw_ts <> '' AND ((SELECT literal FROM params)
                OR (try_strptime(raw_ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                    AND CAST(substr(raw_ts, 18, 2) AS INT) < 60)) THEN raw_ts END AS ts_text,
        NULLIF(regexp_extract(line, 'INFO\|[A-Z]{1,10}\|\[([0-9]{7})', 1), '') AS code,
        NULLIF(regexp_extract(line, 'INFO\|([A-Z]{4,6})', 1), '') AS channel,
        CASE WHEN hdr <> '' THEN regexp_replace(
            regexp_extract(regexp_replace(hdr, '\]+$', ''), '([^\]]*)$', 1),
            '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS payload
    FROM raw_parts
),
parsed_err AS (
    SELECT *,
        CASE WHEN ts_text IS NULL THEN 102 END AS ts_err,
        CASE WHEN code IS NULL THEN 101 END AS code_err,
        CASE WHEN payload IS NULL THEN 104 END AS payload_err,
        CASE
            WHEN payload IS NULL THEN NULL
            WHEN payload = '' THEN ['']
            WHEN regexp_full_match(payload, '(?s)(.*[^,])?(,,)+') THEN
                CASE WHEN regexp_extract(payload, '(?s)^(.*[^,])?(?:,,)+$', 1) = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_extract(payload, '(?s)^(.*[^,])?(?:,,)+$', 1), ',,') END
            ELSE string_split(payload, ',,')
        END AS fields
    FROM parsed
),
lookup_codes AS (SELECT DISTINCT code FROM motion_lookup),
lookup_cands AS (
    SELECT p.line_id,
        CAST(row_number() OVER (PARTITION BY p.line_id ORDER BY m.field_index) - 1 AS INT) AS slot,
        p.code, m.field_index,
        p.fields[m.field_index + 1] AS candidate,
        CASE WHEN p.fields[m.field_index + 1] IS NULL THEN 114 END AS cand_err
    FROM parsed_err p JOIN motion_lookup m ON p.code = m.code
    WHERE p.payload IS NOT NULL
),
rule_input AS (
    SELECT p.line_id, p.code, p.channel, p.fields,
        CASE WHEN p.line = '' THEN 1
             WHEN regexp_replace(p.line, '\[+$', '') = '' THEN 0
             ELSE len(string_split(regexp_replace(p.line, '\[+$', ''), '[')) END AS pieces,
        CASE WHEN p.payload = '' THEN ['']
             WHEN regexp_replace(p.payload, ' +$', '') = '' THEN []::VARCHAR[]
             ELSE string_split(regexp_replace(p.payload, ' +$', ''), ' ') END AS tokens,
        NULLIF(regexp_extract(p.payload, 'playerId=([0-9]{7,12})', 1), '') AS shop_id,
        NULLIF(regexp_extract(p.payload, 'PlayerId=([0-9]{7,12})', 1), '') AS sale_id,
        NULLIF(regexp_extract(p.payload, 'SellerId=([0-9]{7,12})', 1), '') AS seller_id,
        NULLIF(regexp_extract(p.payload, 'BuyerId=([0-9]{7,12})', 1), '') AS buyer_id,
        (SELECT literal FROM params) AS lit
    FROM parsed_err p
    WHERE p.code IS NOT NULL AND p.payload IS NOT NULL AND p.code NOT IN (SELECT code FROM lookup_codes)
),
rule_lists AS (
    SELECT line_id, code, CASE
        WHEN code = '5300210' THEN CASE
            WHEN pieces = 5 AND len(fields) >= 1 THEN [{'slot': 0, 'candidate': fields[1], 'cand_err': NULL::INT}]
            WHEN pieces <> 5 AND len(fields) >= 3 THEN [{'slot': 0, 'candidate': fields[2], 'cand_err': NULL::INT}]
            ELSE [{'slot': 0, 'candidate': NULL::VARCHAR, 'cand_err': 108}] END
        WHEN code = '5300510' THEN CASE
            WHEN shop_id IS NOT NULL THEN [{'slot': 0, 'candidate': shop_id, 'cand_err': NULL::INT}]
            ELSE [{'slot': 0, 'candidate': NULL::VARCHAR, 'cand_err': 109}] END
        WHEN code = '5300581' THEN CASE
            WHEN len(tokens) >= 3 THEN [{'slot': 0, 'candidate': tokens[2], 'cand_err': NULL::INT}]
            ELSE [{'slot': 0, 'candidate': NULL::VARCHAR, 'cand_err': 110}] END
        WHEN code = '5300585' THEN CASE
            WHEN NOT lit AND channel = 'SALE' AND sale_id IS NOT NULL
                THEN [{'slot': 0, 'candidate': sale_id, 'cand_err': NULL::INT}]
            WHEN NOT lit AND channel = 'PLAYER' AND len(fields) >= 1
                THEN [{'slot': 0, 'candidate': fields[1], 'cand_err': NULL::INT}]
            ELSE [{'slot': 0, 'candidate': NULL::VARCHAR, 'cand_err': 111}] END
        WHEN code = '5300586' THEN CASE
            WHEN NOT lit AND channel = 'SALE' AND seller_id IS NOT NULL AND buyer_id IS NOT NULL
                THEN [{'slot': 0, 'candidate': seller_id, 'cand_err': NULL::INT},
                      {'slot': 1, 'candidate': buyer_id, 'cand_err': NULL::INT}]
            WHEN NOT lit AND channel = 'PLAYER' AND len(fields) >= 1
                THEN [{'slot': 0, 'candidate': fields[1], 'cand_err': NULL::INT}]
            ELSE [{'slot': 0, 'candidate': NULL::VARCHAR, 'cand_err': 112}] END
        ELSE [{'slot': 0, 'candidate': NULL::VARCHAR, 'cand_err': 113}]
    END AS cands
    FROM rule_input
),
rule_cands AS (
    SELECT line_id, CAST(c.slot AS INT) AS slot, code, c.candidate AS candidate, CAST(c.cand_err AS INT) AS cand_err
    FROM (SELECT line_id, code, unnest(cands) AS c FROM rule_lists)
),
all_cands AS (
    SELECT line_id, slot, candidate, cand_err FROM lookup_cands
    UNION ALL SELECT line_id, slot, candidate, cand_err FROM rule_cands
    UNION ALL SELECT line_id, 0 AS slot, NULL::VARCHAR AS candidate, 106 AS cand_err
        FROM parsed_err WHERE code IS NULL OR payload IS NULL
),
records AS (
    SELECT c.line_id, c.slot,
        CASE WHEN c.cand_err IS NULL AND regexp_full_match(c.candidate, '[0-9]{7,12}')
             THEN CAST(CAST(c.candidate AS BIGINT) AS VARCHAR) END AS role,
        CAST(CASE
            WHEN c.cand_err IS NOT NULL THEN c.cand_err
            WHEN regexp_full_match(c.candidate, '[0-9]{7,12}') THEN NULL
            WHEN (SELECT literal FROM params) AND regexp_full_match(c.candidate, '[0-9]{3}') THEN CAST(c.candidate AS INT)
            ELSE 115 END AS INT) AS role_err,
        p.line, p.ts_text, p.code, p.payload, p.ts_err, p.code_err, p.payload_err, p.fields
    FROM all_cands c JOIN parsed_err p ON c.line_id = p.line_id
),
events AS (
    SELECT role,
        CASE WHEN (SELECT literal FROM params) THEN epoch_ms(
                make_timestamp(CAST(substr(ts_text, 1, 4) AS BIGINT), 1, 1, 0, 0, 0)
                + to_months(CAST(substr(ts_text, 6, 2) AS INT) - 1)
                + to_days(CAST(substr(ts_text, 9, 2) AS INT) - 1)
                + to_seconds(CAST(substr(ts_text, 12, 2) AS BIGINT) * 3600
                    + CAST(substr(ts_text, 15, 2) AS BIGINT) * 60 + CAST(substr(ts_text, 18, 2) AS BIGINT)))
             ELSE epoch_ms(try_strptime(ts_text, '%Y-%m-%d %H:%M:%S')) END AS ts_ms,
        code, payload, line_id, slot, fields
    FROM records
    WHERE role_err IS NULL AND ts_err IS NULL AND code_err IS NULL AND payload_err IS NULL
),
entries AS (
    SELECT role, ts_ms, payload, line_id, slot, fields[len(fields)] AS instance_id,
        regexp_replace(split_part(payload, '@', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '1' AS is_first
    FROM events WHERE code = '5300055'
),
instance_counts AS (
    SELECT instance_id, count(*) AS entries, count(DISTINCT role) AS actors,
        count(*) BETWEEN 2 AND 6 AS is_team
    FROM entries GROUP BY instance_id
),
team_inst AS (SELECT instance_id, entries FROM instance_counts WHERE is_team),
transitions AS (
    SELECT role, CASE WHEN code = '5300055' THEN 'enter' ELSE 'leave' END AS kind, ts_ms,
        fields[len(fields)] AS instance_id, line_id, slot
    FROM events
    WHERE code IN ('5300055', '5300060') AND fields[len(fields)] IN (SELECT instance_id FROM team_inst)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY role, kind ORDER BY ts_ms, line_id, slot) AS n FROM transitions
),
first_moves AS (
    SELECT role,
        max(CASE WHEN kind = 'enter' AND n = 1 THEN ts_ms END) AS e1,
        max(CASE WHEN kind = 'leave' AND n = 1 THEN ts_ms END) AS l1
    FROM numbered GROUP BY role
),
offsets AS (
    SELECT role, CASE
        WHEN (SELECT literal FROM params) THEN CASE WHEN e1 > l1 THEN 0 ELSE 1 END
        ELSE CASE WHEN l1 < e1 THEN 1 ELSE 0 END END AS off
    FROM first_moves WHERE e1 IS NOT NULL AND l1 IS NOT NULL
),
intervals AS (
    SELECT e.role, CAST(e.n AS INT) AS pair_no, e.ts_ms AS start_ms, l.ts_ms AS end_ms
    FROM numbered e
    JOIN offsets o ON e.role = o.role
    JOIN numbered l ON l.role = e.role AND l.kind = 'leave' AND l.n = e.n + o.off
    WHERE e.kind = 'enter'
),
tagged AS (
    SELECT ev.*, EXISTS (
        SELECT 1 FROM intervals i
        WHERE i.role = ev.role AND i.start_ms <= i.end_ms AND ev.ts_ms BETWEEN i.start_ms AND i.end_ms
    ) AS is_team
    FROM events ev
),
personal AS (SELECT * FROM tagged WHERE NOT is_team),
team AS (SELECT * FROM tagged WHERE is_team),
grade_cut AS (
    SELECT *,
        sum(CASE WHEN is_b THEN 1 ELSE 0 END) OVER (PARTITION BY role ORDER BY ts_ms, line_id, slot
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg,
        sum(CASE WHEN is_b THEN 1 ELSE 0 END) OVER (PARTITION BY role) AS k
    FROM (SELECT *, (code = '5300125' OR (code = '5300055'
            AND regexp_replace(split_part(payload, '@', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '1')) AS is_b
          FROM personal)
),
team_cut AS (
    SELECT *,
        sum(CASE WHEN is_b THEN 1 ELSE 0 END) OVER (PARTITION BY role ORDER BY ts_ms, line_id, slot
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg,
        sum(CASE WHEN is_b THEN 1 ELSE 0 END) OVER (PARTITION BY role) AS k
    FROM (SELECT *, code = '5300055' AS is_b FROM team)
),
grade_marks AS (
    SELECT role, seg, CASE WHEN payload = '' THEN NULL
        WHEN regexp_replace(payload, ',+$', '') = '' THEN NULL
        ELSE string_split(regexp_replace(payload, ',+$', ''), ',')[3] END AS mark
    FROM grade_cut WHERE is_b
),
team_marks AS (
    SELECT role, seg, CASE WHEN payload = '' THEN NULL
        WHEN regexp_replace(payload, ',+$', '') = '' THEN NULL
        ELSE string_split(regexp_replace(payload, ',+$', ''), ',')[14] END AS mark
    FROM team_cut WHERE is_b
),
grade_ev AS (
    SELECT c.role, c.ts_ms, c.code, c.payload, c.line_id, c.slot, CAST(c.seg AS INT) AS segment_no, m.mark
    FROM grade_cut c JOIN grade_marks m ON c.role = m.role AND c.seg = m.seg
    WHERE c.seg >= 1 AND c.seg < c.k
),
team_ev AS (
    SELECT c.role, c.ts_ms, c.code, c.payload, c.line_id, c.slot, CAST(c.seg AS INT) AS segment_no, m.mark
    FROM team_cut c JOIN team_marks m ON c.role = m.role AND c.seg = m.seg
    WHERE c.seg >= 1 AND c.seg < c.k
),
grade_seg AS (
    SELECT role, segment_no, max(mark) AS mark,
        list(CAST(ts_ms AS VARCHAR) || '@' || code || '@' || payload ORDER BY ts_ms, line_id, slot) AS seqs
    FROM grade_ev GROUP BY role, segment_no
),
team_seg AS (
    SELECT role, segment_no, max(mark) AS mark,
        list(CAST(ts_ms AS VARCHAR) || '@' || code || '@' || payload ORDER BY ts_ms, line_id, slot) AS seqs
    FROM team_ev GROUP BY role, segment_no
),
all_seg AS (
    SELECT 'personal' AS stream, * FROM grade_seg
    UNION ALL SELECT 'team' AS stream, * FROM team_seg
),
seg_sizes AS (
    SELECT 'personal' AS stream, role, segment_no, max(mark) AS mark, count(*) AS events,
        min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, max(ts_ms) - min(ts_ms) AS span_ms
    FROM grade_ev GROUP BY role, segment_no
    UNION ALL
    SELECT 'team' AS stream, role, segment_no, max(mark) AS mark, count(*) AS events,
        min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, max(ts_ms) - min(ts_ms) AS span_ms
    FROM team_ev GROUP BY role, segment_no
),
dumps AS (
    SELECT CASE WHEN role_err = 106 THEN 'role-dep' ELSE 'role-unexp' END AS dump, line_id, slot,
        concat_ws('@', role_err, ts_err, code_err, payload_err, line) AS text
    FROM records WHERE role_err IN (106, 113)
),
members AS (SELECT DISTINCT role, instance_id FROM transitions WHERE kind = 'enter'),
links AS (
    SELECT DISTINCT a.role AS src, b.role AS dst FROM members a JOIN members b ON a.instance_id = b.instance_id
),
reach AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
),
components AS (
    SELECT src AS role, CAST(min(CAST(dst AS BIGINT)) AS VARCHAR) AS component, count(DISTINCT dst) AS size
    FROM reach GROUP BY src
),
stored AS (
    SELECT store_file, json,
        json_valid(json) AND json_type(json) = 'OBJECT'
        AND json_extract_string(json, '$.role') IS NOT NULL
        AND json_type(json, '$.seqs') = 'ARRAY' AS ok
    FROM segment_store
),
stored_events AS (
    SELECT store_file, json_extract_string(json, '$.role') AS role, json_extract_string(json, '$.mark') AS mark,
        CAST(i AS INT) AS seq_no, json_extract_string(json, '$.seqs[' || i || ']') AS seq
    FROM (SELECT store_file, json, unnest(range(CAST(json_array_length(json, '$.seqs') AS BIGINT))) AS i
          FROM stored WHERE ok)
)
