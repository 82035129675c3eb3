SELECT file_id, len(content) AS records, min(file_id) OVER (PARTITION BY content) AS original_file_id,
    original_file_id <> file_id AS is_resent
FROM (
    SELECT file_id, coalesce(list(raw ORDER BY record_no) FILTER (octet_length(raw) > 0), []) AS content
    FROM export_records
    GROUP BY file_id
)
