SELECT code, count(*) AS n FROM records WHERE role_err = 113 GROUP BY code
