SELECT * EXCLUDE (valid), list_avg(valid) AS mean_days,
    valid[(len(valid) + 1) // 2] AS median_days, valid[(95 * len(valid) + 99) // 100] AS p95_days
FROM (
    SELECT modo_envio, prioridad, count(*) AS lines, count(*) - count(days) AS undated_lines,
        count(*) FILTER (days < 0) AS negative_lines, list(days ORDER BY days) FILTER (days >= 0) AS valid
    FROM (SELECT *, shipped_on - ordered_on AS days FROM {_facts})
    GROUP BY ALL
)
