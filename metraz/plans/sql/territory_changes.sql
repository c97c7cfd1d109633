WITH v AS (
    SELECT *, lag(unit_name) OVER w AS p_name, lag(voivodeship) OVER w AS p_voi,
           lag(subregion_name) OVER w AS p_sub, lag(county_type) OVER w AS p_type,
           lag(territory_sk) OVER w IS NOT NULL AS has_prev
    FROM dim_territory WINDOW w AS (PARTITION BY teryt_code ORDER BY valid_from, territory_sk))
SELECT * FROM (
    SELECT teryt_code, valid_from AS changed_on, 'unit_name' AS attribute, p_name AS old_value, unit_name AS new_value FROM v WHERE has_prev
    UNION ALL SELECT teryt_code, valid_from, 'voivodeship', p_voi, voivodeship FROM v WHERE has_prev
    UNION ALL SELECT teryt_code, valid_from, 'subregion_name', p_sub, subregion_name FROM v WHERE has_prev
    UNION ALL SELECT teryt_code, valid_from, 'county_type', p_type, county_type FROM v WHERE has_prev)
WHERE rtrim(coalesce(old_value, '')) <> rtrim(coalesce(new_value, ''))
