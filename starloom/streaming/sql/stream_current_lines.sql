SELECT row_id, event_id, changed_at, * EXCLUDE (row_id, event_id, changed_at, op, sent_at)
FROM {_deciding_events}
WHERE op <> 'delete'
