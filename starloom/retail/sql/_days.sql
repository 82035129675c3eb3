SELECT DISTINCT day FROM (SELECT unnest([ordered_on, shipped_on]) AS day FROM {_lines}) WHERE day IS NOT NULL
