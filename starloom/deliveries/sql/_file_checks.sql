SELECT file_id, count(line_no) AS data_records, coalesce(array_to_string(missing, ','), '') AS missing_headers,
    count(*) FILTER (surplus < 0) AS short_records, count(*) FILTER (surplus > 0) AS long_records,
    count(*) FILTER (bad_number) AS bad_number_records, count(*) FILTER (bad_date) AS bad_date_records,
    len(missing) + long_records + bad_number_records + bad_date_records = 0 AS accepted
FROM {_missing_headers} LEFT JOIN {_typed_records} USING (file_id)
GROUP BY file_id, missing
