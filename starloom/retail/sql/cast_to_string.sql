SELECT row_id, postal_code, {_legacy_postal_code} AS legacy_postal_code FROM order_lines
