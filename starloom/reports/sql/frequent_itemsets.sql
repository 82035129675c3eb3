WITH items AS {_basket_items},
twos AS (
    SELECT orden_id, [a.item, b.item] AS members FROM items a JOIN items b USING (orden_id) WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY a.item, b.item) >= 5
),
threes AS (
    SELECT orden_id, list_append(s.members, item) AS members FROM twos s JOIN items USING (orden_id)
    WHERE s.members[-1] < item
    QUALIFY count(*) OVER (PARTITION BY s.members, item) >= 5
),
fours AS (
    SELECT orden_id, list_append(s.members, item) AS members FROM threes s JOIN items USING (orden_id)
    WHERE s.members[-1] < item
    QUALIFY count(*) OVER (PARTITION BY s.members, item) >= 5
)
SELECT members[1] AS product_1, members[2] AS product_2, members[3] AS product_3, members[4] AS product_4,
    len(members) AS set_size, count(*) AS baskets
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY members
