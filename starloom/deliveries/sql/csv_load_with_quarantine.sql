WITH judged AS (
    SELECT * EXCLUDE (missing, surplus, bad_number, bad_date),
        CASE
            WHEN len(missing) > 0 THEN 'missing_header'
            WHEN surplus > 0 THEN 'too_long'
            WHEN bad_number THEN 'bad_number'
            WHEN bad_date THEN 'bad_date'
        END AS reason
    FROM {_typed_records} JOIN {_missing_headers} USING (file_id)
)
SELECT file_id, line_no, reason FROM judged WHERE reason IS NOT NULL
UNION ALL BY NAME FROM judged WHERE reason IS NULL
