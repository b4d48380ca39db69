SELECT code, count(*) AS n FROM events GROUP BY code ORDER BY n DESC, code
