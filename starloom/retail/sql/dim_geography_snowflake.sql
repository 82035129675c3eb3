WITH firsts AS (
    SELECT DISTINCT country, state, city,
        min(row_id) OVER (PARTITION BY country) AS first_country,
        min(row_id) OVER (PARTITION BY country, state) AS first_state,
        min(row_id) OVER (PARTITION BY country, state, city) AS first_city
    FROM order_lines
),
keyed AS (
    SELECT *, dense_rank() OVER (ORDER BY first_country) AS country_key,
        dense_rank() OVER (ORDER BY first_state) AS state_key, dense_rank() OVER (ORDER BY first_city) AS city_key
    FROM firsts
)
SELECT 'country' AS geo_level, country_key AS member_key, NULL::BIGINT AS parent_key, country AS member_name FROM keyed
UNION SELECT 'state', state_key, country_key, state FROM keyed
UNION SELECT 'city', city_key, state_key, city FROM keyed
