WITH catalog AS (SELECT v.id AS variable_id,
       substr(concat_ws(' - ', NULLIF(s.name, ''), NULLIF(v.n1, ''), NULLIF(v.n2, '')), 1, 400) AS name,
       v.subjectId AS subject_id, r.category, r.measure, v.measureUnitName AS unit_of_measure,
       5 AS unit_level, v.n1 AS dimension_1, v.n2 AS dimension_2
FROM api_variables v
JOIN (SELECT * FROM (VALUES ('K1101', NULL, 'prices', 'median_price_sqm'), ('K1102', NULL, 'prices', 'avg_price_sqm'),
                            ('K1103', NULL, 'prices', 'avg_dwelling_price'), ('K1104', NULL, 'transactions', 'dwellings_sold'),
                            ('K1105', NULL, 'transactions', 'floor_area_sold'),
                            (NULL, 845101, 'income', 'avg_gross_salary'), (NULL, 845102, 'demography', 'population'),
                            (NULL, 845103, 'supply', 'dwellings_completed'), (NULL, 845104, 'supply', 'floor_area_completed'),
                            (NULL, 845105, 'housing_stock', 'dwellings_per_1000'),
                            (NULL, 845106, 'housing_stock', 'persons_per_dwelling'),
                            (NULL, 845107, 'housing_stock', 'floor_area_per_person')) t(subject, vid, category, measure)) r
  ON r.subject = v.subjectId OR (r.vid = v.id AND v.subjectId NOT IN ('K1101', 'K1102', 'K1103', 'K1104', 'K1105'))
LEFT JOIN api_subjects s ON s.id = v.subjectId),
ranges AS (SELECT c.variable_id, 5 AS unit_level,
       greatest(2010, list_min(list_filter(s.years, lambda y: y IS NOT NULL))) AS year_from,
       list_max(list_filter(s.years, lambda y: y IS NOT NULL)) AS year_to
FROM (SELECT v.id AS variable_id,
       substr(concat_ws(' - ', NULLIF(s.name, ''), NULLIF(v.n1, ''), NULLIF(v.n2, '')), 1, 400) AS name,
       v.subjectId AS subject_id, r.category, r.measure, v.measureUnitName AS unit_of_measure,
       5 AS unit_level, v.n1 AS dimension_1, v.n2 AS dimension_2
FROM api_variables v
JOIN (SELECT * FROM (VALUES ('K1101', NULL, 'prices', 'median_price_sqm'), ('K1102', NULL, 'prices', 'avg_price_sqm'),
                            ('K1103', NULL, 'prices', 'avg_dwelling_price'), ('K1104', NULL, 'transactions', 'dwellings_sold'),
                            ('K1105', NULL, 'transactions', 'floor_area_sold'),
                            (NULL, 845101, 'income', 'avg_gross_salary'), (NULL, 845102, 'demography', 'population'),
                            (NULL, 845103, 'supply', 'dwellings_completed'), (NULL, 845104, 'supply', 'floor_area_completed'),
                            (NULL, 845105, 'housing_stock', 'dwellings_per_1000'),
                            (NULL, 845106, 'housing_stock', 'persons_per_dwelling'),
                            (NULL, 845107, 'housing_stock', 'floor_area_per_person')) t(subject, vid, category, measure)) r
  ON r.subject = v.subjectId OR (r.vid = v.id AND v.subjectId NOT IN ('K1101', 'K1102', 'K1103', 'K1104', 'K1105'))
LEFT JOIN api_subjects s ON s.id = v.subjectId) c
JOIN api_subjects s ON s.id = c.subject_id
WHERE len(list_filter(s.years, lambda y: y IS NOT NULL)) > 0)
SELECT 'variable_catalog' AS table_name,
       (SELECT count(*) FROM (SELECT variable_id FROM variable_catalog UNION SELECT variable_id FROM catalog)) AS row_count
UNION ALL SELECT 'ingestion_config',
       (SELECT count(*) FROM ingestion_config)
       + (SELECT count(*) FROM ranges r WHERE NOT EXISTS (
              SELECT 1 FROM ingestion_config c WHERE c.variable_id = r.variable_id AND c.unit_level = r.unit_level))
UNION ALL SELECT 'quality_attribute',
       (SELECT count(*) FROM (SELECT attribute_id FROM quality_attribute UNION SELECT id FROM api_attributes))
UNION ALL SELECT 'county_classification',
       (SELECT count(*) FROM (SELECT teryt_code FROM classified WHERE fetched_on = (SELECT min(fetched_on) FROM admin_units)
                              UNION
                              SELECT teryt_code FROM classified WHERE fetched_on = (SELECT max(fetched_on) FROM admin_units)))
