SELECT row_id, l.sub_category, quantity, q1, q3
FROM order_lines l
JOIN (
    SELECT sub_category, list_sort(list(quantity))[(count(*) + 3) // 4] AS q1,
        list_sort(list(quantity))[(3 * count(*) + 3) // 4] AS q3
    FROM order_lines
    WHERE quantity IS NOT NULL
    GROUP BY sub_category
) q ON q.sub_category IS NOT DISTINCT FROM l.sub_category
WHERE quantity NOT BETWEEN q1 - 3 * (q3::HUGEINT - q1) AND q3 + 3 * (q3::HUGEINT - q1)
