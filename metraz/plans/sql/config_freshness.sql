SELECT c.config_id, c.variable_id, c.unit_level, l.last_landed_date, k.last_ok_at, c.last_loaded_at,
       CASE WHEN l.last_landed_date IS NULL THEN false
            WHEN c.last_loaded_at IS NULL THEN true
            ELSE l.last_landed_date > CAST(timezone('UTC', c.last_loaded_at) AS DATE) END AS stale
FROM ingestion_config c
LEFT JOIN (SELECT variable_id, max(ingestion_date) AS last_landed_date FROM landing_docs GROUP BY ALL) l
  ON l.variable_id = c.variable_id
LEFT JOIN (SELECT variable_id, max(coalesce(finished_at, started_at)) AS last_ok_at FROM ingestion_log
           WHERE status = 'OK' AND variable_id IS NOT NULL GROUP BY ALL) k ON k.variable_id = c.variable_id
