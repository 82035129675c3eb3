SELECT DISTINCT orden_id, id_producto AS item FROM stored_facts WHERE orden_id IS NOT NULL AND id_producto IS NOT NULL
