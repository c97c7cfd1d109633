SELECT coalesce(t.variable_id, s.variable_id) AS variable_id,
       CASE WHEN s.variable_id IS NOT NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN s.variable_id IS NOT NULL THEN s.subject_id ELSE t.subject_id END AS subject_id,
       CASE WHEN s.variable_id IS NOT NULL THEN s.category ELSE t.category END AS category,
       CASE WHEN s.variable_id IS NOT NULL THEN s.measure ELSE t.measure END AS measure,
       CASE WHEN s.variable_id IS NOT NULL THEN s.unit_of_measure ELSE t.unit_of_measure END AS unit_of_measure,
       CASE WHEN s.variable_id IS NOT NULL THEN s.unit_level ELSE t.unit_level END AS unit_level,
       CASE WHEN s.variable_id IS NOT NULL THEN s.dimension_1 ELSE t.dimension_1 END AS dimension_1,
       CASE WHEN s.variable_id IS NOT NULL THEN s.dimension_2 ELSE t.dimension_2 END AS dimension_2,
       CASE WHEN t.variable_id IS NOT NULL THEN t.is_active ELSE true END AS is_active,
       CASE WHEN s.variable_id IS NOT NULL THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE t.modified_at END AS modified_at
FROM variable_catalog t FULL OUTER JOIN (SELECT v.id AS variable_id,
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
LEFT JOIN api_subjects s ON s.id = v.subjectId) s ON s.variable_id = t.variable_id
