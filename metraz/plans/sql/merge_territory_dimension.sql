SELECT CAST(row_number() OVER (ORDER BY fetched_on, teryt_code) AS BIGINT) AS territory_sk,
       teryt_code, name AS unit_name, 'county' AS level_name, voivodeship, subregion_code, subregion_name, county_type,
       CASE WHEN fetched_on = (SELECT min(fetched_on) FROM admin_units) THEN DATE '2010-01-01' ELSE fetched_on END AS valid_from,
       lead(fetched_on) OVER (PARTITION BY teryt_code ORDER BY fetched_on) AS valid_to,
       lead(fetched_on) OVER (PARTITION BY teryt_code ORDER BY fetched_on) IS NULL AS is_current
FROM (SELECT *, lag(norm) OVER (PARTITION BY teryt_code ORDER BY fetched_on) AS prev2
      FROM appearances
      WHERE fetched_on IN ((SELECT min(fetched_on) FROM admin_units), (SELECT max(fetched_on) FROM admin_units)))
WHERE prev2 IS NULL OR prev2 <> norm
