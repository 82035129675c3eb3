SELECT f.file_id, if(len(missing) = 0, 'loaded', 'refused') AS status,
    count(line_no) AS landed_lines, coalesce(sum(sales), 0) AS total_sales
FROM {_missing_headers} f LEFT JOIN {_typed_records} r ON r.file_id = f.file_id AND len(missing) = 0
GROUP BY ALL
