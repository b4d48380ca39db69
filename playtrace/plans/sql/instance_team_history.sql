, arrived AS (
    SELECT e.instance_id, e.line_id, e.ts_ms, g.log_file,
        row_number() OVER (PARTITION BY e.instance_id ORDER BY e.line_id, e.slot) AS n
    FROM entries e JOIN game_log g ON g.line_id = e.line_id
)
SELECT instance_id, max(line_id) FILTER (n = 2) AS joined_line_id, max(log_file) FILTER (n = 2) AS joined_file,
    max(ts_ms) FILTER (n = 2) AS joined_ms, max(line_id) FILTER (n = 7) AS left_line_id,
    max(log_file) FILTER (n = 7) AS left_file, max(ts_ms) FILTER (n = 7) AS left_ms, count(*) AS entries
FROM arrived GROUP BY instance_id HAVING count(*) >= 2
