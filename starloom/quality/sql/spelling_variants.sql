SELECT column_name, variant,
    first_value(variant) OVER (
        PARTITION BY column_name, lower(trim(regexp_replace(variant, '[ \t\r\n\xA0]+', ' ', 'g'), ' '))
        ORDER BY lines DESC, first_row_id
    ) AS standard_spelling,
    lines
FROM (
    SELECT column_name, value AS variant, count(*) AS lines, min(row_id) AS first_row_id
    FROM {_text_values}
    WHERE column_name IN ('customer_id', 'product_id', 'ship_mode', 'city') AND value IS NOT NULL
    GROUP BY ALL
)
QUALIFY variant <> standard_spelling
