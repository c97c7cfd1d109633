SELECT c.config_id, c.variable_id, c.unit_level, c.year_from, c.year_to, c.is_active,
       coalesce(k.last_ok_at, c.last_loaded_at) AS last_loaded_at
FROM ingestion_config c
LEFT JOIN (SELECT variable_id, max(coalesce(finished_at, started_at)) AS last_ok_at FROM ingestion_log
           WHERE status = 'OK' AND variable_id IS NOT NULL GROUP BY ALL) k ON k.variable_id = c.variable_id
