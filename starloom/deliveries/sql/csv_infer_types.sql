SELECT file_id, column_no, column_name,
    CASE
        WHEN count(line_no) = 0 THEN 'string'
        WHEN count(whole) = count(line_no) THEN 'long'
        WHEN count(number) = count(value) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(line_no) - count(value) AS missing_values
FROM (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
    FROM {_records}
    WHERE line_no = 0
)
LEFT JOIN {_cells} USING (file_id, column_no, column_name)
GROUP BY ALL
