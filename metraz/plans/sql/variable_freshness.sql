SELECT c.config_id, c.variable_id, c.unit_level, c.year_from, c.year_to, l.first_data_year, l.last_data_year,
       p.last_landed_date,
       l.last_data_year IS NULL OR (c.year_to IS NOT NULL AND l.last_data_year < c.year_to) AS behind
FROM ingestion_config c
LEFT JOIN (SELECT variable_id, min(year) AS first_data_year, max(year) AS last_data_year
           FROM (SELECT variable_id, ingestion_date, TRY_CAST(v."year" AS INTEGER) AS year
                 FROM (SELECT variable_id, ingestion_date, unnest(u."values") AS v
                       FROM (SELECT variable_id, ingestion_date, unnest(results) AS u FROM landing_docs)))
           GROUP BY variable_id) l ON l.variable_id = c.variable_id
LEFT JOIN (SELECT variable_id, max(ingestion_date) AS last_landed_date FROM landing_docs GROUP BY variable_id) p
  ON p.variable_id = c.variable_id
