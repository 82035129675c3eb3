SELECT i.event_id, i.row_id, i.changed_at AS placed_at, min(u.changed_at) AS confirmed_at
FROM (FROM {_inserts} WHERE ship_date IS NULL) i
LEFT JOIN (FROM order_feed WHERE op = 'update' AND ship_date IS NOT NULL) u
    ON u.row_id = i.row_id AND u.changed_at BETWEEN i.changed_at AND i.changed_at + INTERVAL 168 HOURS
GROUP BY ALL
