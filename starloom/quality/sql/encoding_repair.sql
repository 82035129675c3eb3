SELECT column_name, value AS garbled, repaired, lines
FROM (
    SELECT *, {_repaired_value} AS repaired
    FROM (SELECT column_name, value, count(*) AS lines FROM {_text_values} GROUP BY ALL)
)
WHERE repaired IS NOT NULL
