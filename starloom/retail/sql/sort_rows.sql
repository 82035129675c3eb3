SELECT row_id, ordered_on, row_number() OVER (ORDER BY ordered_on NULLS LAST, row_id) AS sorted_no FROM {_lines}
