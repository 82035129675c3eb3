FROM order_lines WHERE row_id NOT IN (SELECT row_id FROM {_deciding_events})
UNION ALL BY NAME
SELECT * EXCLUDE (event_id, op, changed_at, sent_at) FROM {_deciding_events} WHERE op <> 'delete'
