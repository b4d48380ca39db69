SELECT count(role_err) AS role_invalid, count(*) FILTER (WHERE role_err = 106) AS role_dependent,
    count(*) FILTER (WHERE role_err = 113) AS role_unexpected
FROM records
