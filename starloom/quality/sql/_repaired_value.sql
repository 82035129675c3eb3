-- The column value with its code points taken as UTF-8 bytes; null if it is not garbled that way.
CASE WHEN regexp_full_match(value, '[\x00-\xFF]*[\x80-\xFF][\x00-\xFF]*') THEN try(decode(unhex(array_to_string(
    [printf('%02x', unicode(letter)) FOR letter IN regexp_extract_all(value, '(?s).')], ''
)))) END
