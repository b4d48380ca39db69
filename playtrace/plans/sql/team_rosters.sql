SELECT t.instance_id, t.entries, list_sort(list(DISTINCT e.role)) AS members,
    min(e.ts_ms) AS first_ms, max(e.ts_ms) AS last_ms
FROM team_inst t JOIN entries e ON e.instance_id = t.instance_id GROUP BY t.instance_id, t.entries
