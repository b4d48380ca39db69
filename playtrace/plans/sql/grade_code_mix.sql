SELECT mark, code, count(*) AS events, count(DISTINCT role) AS actors,
    count(DISTINCT (role, segment_no)) AS segments
FROM grade_ev GROUP BY mark, code
