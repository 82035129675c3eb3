SELECT event_id, changed_at::DATE AS changed_on FROM order_feed
