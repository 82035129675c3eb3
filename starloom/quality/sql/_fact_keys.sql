FROM (SELECT COLUMNS('^id_'), sales_cents FROM {_facts})
UNPIVOT INCLUDE NULLS (key FOR key_column IN (COLUMNS('^id_')))
