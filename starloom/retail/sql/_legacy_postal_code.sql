CASE WHEN regexp_full_match(postal_code, '[0-9]{1,15}') THEN postal_code::BIGINT || '.0'
    ELSE coalesce(postal_code, 'nan') END
