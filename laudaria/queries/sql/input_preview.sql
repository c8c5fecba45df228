SELECT *
FROM reports
ORDER BY ALL
LIMIT 3
