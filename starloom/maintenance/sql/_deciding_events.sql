FROM order_feed
WHERE op IN ('insert', 'update', 'delete')
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, event_id DESC) = 1
