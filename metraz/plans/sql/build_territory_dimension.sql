SELECT CAST(row_number() OVER (ORDER BY teryt_code) AS BIGINT) AS territory_sk, teryt_code,
       name AS unit_name, 'county' AS level_name, voivodeship, subregion_code, subregion_name, county_type,
       DATE '2010-01-01' AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current
FROM classified WHERE fetched_on = (SELECT min(fetched_on) FROM admin_units)
