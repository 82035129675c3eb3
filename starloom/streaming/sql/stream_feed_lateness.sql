SELECT sent_at::DATE AS sent_on, op, count(*) AS deliveries, count(DISTINCT event_id) AS distinct_events,
    count(DISTINCT event_id) FILTER (delay > 3600) AS late_events,
    count(DISTINCT event_id) FILTER (delay < 0) AS early_events, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(sent_at) - epoch_us(changed_at)) / 1e6 AS delay FROM order_feed)
GROUP BY ALL
