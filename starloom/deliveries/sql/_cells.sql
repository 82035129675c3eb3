-- One row per data record and header field. The token is the field as written, and the value is null if it is missing.
WITH records AS {_records},
columns AS (
    SELECT file_id, len(fields) AS width, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS column_no,
        list_position(fields, unnest(fields)) AS first_no
    FROM records
    WHERE line_no = 0
)
SELECT file_id, line_no, column_no, column_name, column_no = first_no AS is_first, len(fields) - width AS surplus,
    fields[column_no] AS token,
    CASE WHEN token NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN token END AS value,
    CASE WHEN regexp_full_match(token, '[+-]?\d+') THEN try_cast(token AS BIGINT) END AS whole,
    CASE WHEN regexp_full_match(token, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(token AS DOUBLE) END AS number
FROM records JOIN columns USING (file_id)
WHERE line_no > 0
