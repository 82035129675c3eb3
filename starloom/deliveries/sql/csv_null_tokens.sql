SELECT column_name, token, count(*) AS fields, count(DISTINCT file_id) AS files
FROM {_cells}
WHERE token IS NOT NULL AND value IS NULL
GROUP BY ALL
