SELECT v.id AS variable_id,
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
LEFT JOIN api_subjects s ON s.id = v.subjectId
