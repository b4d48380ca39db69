, bounds AS (
    SELECT c.role, m.mark, c.seg, c.k,
        lead(c.ts_ms) OVER (PARTITION BY c.role ORDER BY c.ts_ms, c.line_id, c.slot) - c.ts_ms AS stay_ms
    FROM grade_cut c JOIN grade_marks m ON c.role = m.role AND c.seg = m.seg WHERE c.is_b
)
SELECT mark, count(*) AS segments, count(DISTINCT role) AS actors, quantile_disc(stay_ms, 0.5) AS median_ms,
    quantile_disc(stay_ms, 0.9) AS p90_ms, max(stay_ms) AS max_ms
FROM bounds WHERE seg < k GROUP BY mark
