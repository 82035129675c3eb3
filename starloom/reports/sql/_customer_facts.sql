SELECT *, date_trunc('month', ordered_on)::DATE AS month FROM {_facts}
WHERE id_cliente IS NOT NULL AND ordered_on IS NOT NULL
