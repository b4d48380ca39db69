, stays AS (
    SELECT instance_id, role, min(ts_ms) FILTER (kind = 'enter') AS a, max(ts_ms) FILTER (kind = 'leave') AS b
    FROM (SELECT *, count(*) FILTER (kind = 'leave') OVER (PARTITION BY instance_id, role ORDER BY ts_ms, line_id, slot
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS v FROM transitions)
    GROUP BY instance_id, role, v HAVING count(DISTINCT kind) = 2
)
SELECT x.role AS role_a, y.role AS role_b, count(DISTINCT x.instance_id) AS instances,
    CAST(sum(least(x.b, y.b) - greatest(x.a, y.a)) AS BIGINT) AS together_ms
FROM stays x JOIN stays y ON x.instance_id = y.instance_id AND CAST(x.role AS BIGINT) < CAST(y.role AS BIGINT)
WHERE least(x.b, y.b) > greatest(x.a, y.a) GROUP BY ALL
