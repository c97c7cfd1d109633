WITH expected AS (
    SELECT DISTINCT unit_id, level FROM admin_units WHERE fetched_on = (SELECT max(fetched_on) FROM admin_units)
)
SELECT c.config_id, c.variable_id, c.unit_level, y.year, count(*) AS expected_units,
       count(*) FILTER (o.variable_id IS NULL) AS missing_units
FROM ingestion_config c
JOIN years y ON y.year >= coalesce(c.year_from, y.year) AND y.year <= coalesce(c.year_to, y.year)
JOIN expected e ON e.level = c.unit_level
LEFT JOIN observations o ON o.variable_id = c.variable_id AND o.year = y.year AND o.teryt_code = e.unit_id
WHERE c.is_active
GROUP BY ALL
HAVING count(*) FILTER (o.variable_id IS NULL) > 0
