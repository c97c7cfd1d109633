WITH t AS (SELECT * FROM classified WHERE fetched_on = (SELECT min(fetched_on) FROM admin_units)),
s AS (SELECT * FROM classified WHERE fetched_on = (SELECT max(fetched_on) FROM admin_units))
SELECT coalesce(t.teryt_code, s.teryt_code) AS teryt_code,
       CASE WHEN s.teryt_code IS NOT NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN s.teryt_code IS NOT NULL THEN s.voivodeship ELSE t.voivodeship END AS voivodeship,
       CASE WHEN s.teryt_code IS NOT NULL THEN s.subregion_code ELSE t.subregion_code END AS subregion_code,
       CASE WHEN s.teryt_code IS NOT NULL THEN s.subregion_name ELSE t.subregion_name END AS subregion_name,
       CASE WHEN s.teryt_code IS NOT NULL THEN s.county_type ELSE t.county_type END AS county_type
FROM t FULL OUTER JOIN s ON s.teryt_code = t.teryt_code
