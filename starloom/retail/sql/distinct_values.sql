SELECT DISTINCT shipped_on AS fecha_completa FROM {_lines}
