SELECT 'records' AS stage, (SELECT count(*) FROM records) AS n
UNION ALL SELECT 'valid_records', (SELECT count(*) FROM events)
UNION ALL SELECT 'actors', (SELECT count(DISTINCT role) FROM events)
UNION ALL SELECT 'team_instances', (SELECT count(*) FROM team_inst)
UNION ALL SELECT 'personal_actors', (SELECT count(DISTINCT role) FROM personal)
UNION ALL SELECT 'team_actors', CASE WHEN (SELECT literal FROM params)
    THEN (SELECT count(*) FROM (SELECT role FROM transitions GROUP BY role HAVING count(DISTINCT kind) = 2))
    ELSE (SELECT count(DISTINCT role) FROM team) END
UNION ALL SELECT 'grade_segments', (SELECT count(*) FROM grade_seg)
UNION ALL SELECT 'team_segments', (SELECT count(*) FROM team_seg)
