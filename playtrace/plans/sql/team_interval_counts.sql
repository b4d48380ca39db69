SELECT role, count(*) AS intervals, count(*) FILTER (WHERE start_ms > end_ms) AS backwards,
    CAST(coalesce(sum(end_ms - start_ms) FILTER (WHERE start_ms <= end_ms), 0) AS BIGINT) AS team_ms
FROM intervals GROUP BY role
