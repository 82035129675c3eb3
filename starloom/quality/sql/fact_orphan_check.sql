SELECT key_column, count(*) AS facts, count(*) - count(key) AS null_facts,
    count(key) FILTER (table_name IS NULL) AS orphan_facts,
    count(DISTINCT key) FILTER (table_name IS NULL) AS orphan_keys,
    coalesce(sum(sales_cents) FILTER (key IS NOT NULL AND table_name IS NULL), 0)::DOUBLE AS orphan_sales
FROM {_fact_keys}
LEFT JOIN (SELECT table_name, unnest(key_columns) AS key_column, key FROM {_members}) USING (key_column, key)
GROUP BY key_column
