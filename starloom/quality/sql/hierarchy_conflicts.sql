WITH links AS (
    SELECT unnest(['sub_category', 'city', 'state', 'country']) AS child_column,
        unnest([sub_category, city, state, country]) AS child_value,
        unnest([category, state, country, market]) AS parent
    FROM order_lines
)
SELECT child_column, child_value, count(*) AS parents, first(parent ORDER BY size DESC, parent) AS usual_parent,
    (sum(size) - max(size))::BIGINT AS other_lines
FROM (SELECT *, count(*) AS size FROM links WHERE child_value IS NOT NULL AND parent IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING parents > 1
