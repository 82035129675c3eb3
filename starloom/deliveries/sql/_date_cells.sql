WITH dates AS (
    FROM {_cells} WHERE is_first AND column_name IN ('Order Date', 'Ship Date') AND value IS NOT NULL
),
styles (preference, style, shape) AS (
    VALUES (1, 'y-m-d', '\d{4}-\d\d?-\d\d?'), (2, 'y/m/d', '\d{4}/\d\d?/\d\d?'),
        (3, 'm-d-y', '\d\d?-\d\d?-\d{4}'), (4, 'm/d/y', '\d\d?/\d\d?/\d{4}'),
        (5, 'd-m-y', '\d\d?-\d\d?-\d{4}'), (6, 'd/m/y', '\d\d?/\d\d?/\d{4}')
),
readings AS (
    SELECT value, preference, style, regexp_extract_all(value, '\d+') AS parts,
        try(make_date(
            parts[(strpos(style, 'y') + 1) // 2]::INT,
            parts[(strpos(style, 'm') + 1) // 2]::INT,
            parts[(strpos(style, 'd') + 1) // 2]::INT
        )) AS parsed
    FROM (SELECT DISTINCT value FROM dates)
    JOIN styles ON regexp_full_match(value, shape || '( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
),
chosen AS (
    SELECT file_id, column_name, arg_min(style, preference) AS style
    FROM (SELECT file_id, column_name, arg_min(value, line_no) AS value FROM dates GROUP BY ALL)
    JOIN readings USING (value)
    WHERE parsed IS NOT NULL
    GROUP BY ALL
)
SELECT file_id, line_no, column_name, value AS date_text, style, parsed
FROM dates LEFT JOIN chosen USING (file_id, column_name) LEFT JOIN readings USING (value, style)
