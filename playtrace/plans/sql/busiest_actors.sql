SELECT CAST(rank AS INT) AS rank, role, events, events / (SELECT count(*) FROM events) AS share FROM (
    SELECT role, count(*) AS events, row_number() OVER (ORDER BY count(*) DESC, role) AS rank
    FROM events GROUP BY role
) WHERE rank <= 10
