SELECT role, count(*) AS events, count(*) FILTER (WHERE NOT is_team) AS personal_events,
    count(*) FILTER (WHERE is_team) AS team_events, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM tagged GROUP BY role
