WITH cohorts AS (SELECT id_cliente, min(month) AS cohort_month FROM {_customer_facts} GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since,
    count(DISTINCT id_cliente) AS active_customers,
    cohort_size, count(DISTINCT id_cliente) / cohort_size AS retention
FROM {_customer_facts}
JOIN cohorts USING (id_cliente)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
