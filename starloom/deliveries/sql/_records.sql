-- The non-empty records, decoded and split. Line 0 is the header.
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY record_no) - 1 AS line_no,
    list_transform(
        regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
FROM (
    SELECT *, array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(raw), '..')], '') AS text
    FROM export_records
    WHERE octet_length(raw) > 0
)
