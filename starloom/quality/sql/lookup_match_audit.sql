SELECT lookup_name, count(*) FILTER (len(found) = 0) AS unmatched_lines,
    count(*) FILTER (len(found) = 1) AS single_lines,
    count(*) FILTER (len(found) > 1) AS multiple_lines, sum(greatest(len(found) - 1, 0))::BIGINT AS extra_rows
FROM {_line_matches}
UNPIVOT (found FOR lookup_name IN (order_date, ship_date, product, customer, order_detail, geography))
GROUP BY lookup_name
