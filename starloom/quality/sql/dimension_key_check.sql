WITH uses AS (SELECT key, list(DISTINCT key_column) AS used_as FROM {_fact_keys} GROUP BY key)
SELECT table_name, count(*) AS members, min(key) AS min_key, max(key) AS max_key,
    min(key) = 1 AND max(key) = count(*) AS is_dense,
    count(DISTINCT natural_key) FILTER (holders > 1) AS repeated_natural_keys,
    count(*) FILTER (NOT list_has_any(key_columns, coalesce(used_as, []))) AS unused_members
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, natural_key) AS holders FROM {_members})
LEFT JOIN uses USING (key)
GROUP BY table_name
