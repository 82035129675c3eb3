WITH repairs AS (SELECT value, {_repaired_value} AS repaired FROM (SELECT DISTINCT value FROM {_text_values})),
cells AS (
    SELECT *, count(*) OVER spelling AS lines, min(row_id) OVER spelling AS first_row_id
    FROM (
        SELECT row_id, column_name, coalesce(repaired, value) AS text
        FROM {_text_values} LEFT JOIN repairs USING (value)
    )
    WINDOW spelling AS (PARTITION BY column_name, text)
),
standardized AS (
    SELECT row_id, column_name,
        CASE WHEN column_name IN ('customer_id', 'product_id', 'ship_mode', 'city') THEN first_value(text) OVER (
            PARTITION BY column_name, lower(trim(regexp_replace(text, '[ \t\r\n\xA0]+', ' ', 'g'), ' '))
            ORDER BY lines DESC, first_row_id
        ) ELSE text END AS standard
    FROM cells
),
mended AS (
    PIVOT standardized ON column_name IN (
        'order_id', 'order_date', 'ship_date', 'ship_mode', 'order_priority', 'customer_id', 'customer_name', 'segment',
        'product_id', 'product_name', 'category', 'sub_category', 'region', 'country', 'state', 'city', 'market',
        'postal_code'
    ) USING first(standard) GROUP BY row_id
),
padded AS (
    SELECT
        m.* REPLACE (
            CASE WHEN regexp_full_match(m.postal_code, '[0-9]+')
                THEN arg_max(m.postal_code, length(m.postal_code)) OVER same_code
                ELSE m.postal_code
            END AS postal_code
        ),
        sales, quantity, discount, profit, shipping_cost
    FROM mended m JOIN order_lines USING (row_id)
    WINDOW same_code AS (PARTITION BY m.country, m.state, ltrim(m.postal_code, '0'))
)
SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM padded GROUP BY ALL
