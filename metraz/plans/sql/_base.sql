-- Shared steps of the refresh, in plain SQL over the source tables.
files AS (
    SELECT * FROM landing_docs
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY page) = 1
),
units AS (
    SELECT doc_id, ingestion_date, variable_id, page, unnest(results) AS u FROM files
),
unit_values AS (
    SELECT doc_id, ingestion_date, variable_id, page, u.id AS teryt_code, u.name AS unit_name,
           unnest(u."values") AS v
    FROM units
),
landed AS (
    SELECT doc_id, ingestion_date, variable_id, page, teryt_code, unit_name,
           TRY_CAST(v."year" AS INTEGER) AS year, v.val AS val, v.attrId AS attribute_id
    FROM unit_values
),
levels AS (
    SELECT variable_id, max(unit_level) AS unit_level FROM ingestion_config GROUP BY variable_id
),
enriched AS (
    SELECT l.*, q.is_value, q.symbol, lv.unit_level
    FROM landed l
    LEFT JOIN quality_attribute q ON q.attribute_id = l.attribute_id
    LEFT JOIN levels lv ON lv.variable_id = l.variable_id
),
observations AS (
    SELECT variable_id, teryt_code, unit_name, year,
           CASE WHEN is_value THEN val END AS value,
           val,
           NULLIF(trim(symbol), '') AS quality_flag,
           attribute_id, unit_level,
           CASE WHEN unit_level = 4 THEN 'subregion' WHEN unit_level = 5 THEN 'county' ELSE 'other' END AS level_name,
           substr(teryt_code, 3, 2) AS voivodeship_code,
           substr(teryt_code, 1, 7) AS subregion_code,
           ingestion_date
    FROM enriched
    QUALIFY row_number() OVER (
        PARTITION BY teryt_code, year, variable_id
        ORDER BY ingestion_date DESC NULLS LAST, unit_level DESC NULLS LAST, attribute_id DESC NULLS LAST,
                 val DESC NULLS LAST, unit_name DESC NULLS LAST, doc_id DESC) = 1
),
au AS (SELECT DISTINCT fetched_on, unit_id, name, level FROM admin_units),
classified AS (
    SELECT c.fetched_on, c.unit_id AS teryt_code, c.name,
           upper(left(v.name, 1)) || lower(substr(v.name, 2)) AS voivodeship,
           substr(c.unit_id, 1, 7) AS subregion_code,
           upper(left(s.name, 1)) || lower(substr(s.name, 2)) AS subregion_name,
           CASE WHEN TRY_CAST(substr(c.unit_id, 8, 2) AS INTEGER) >= 61 THEN 'city' ELSE 'rural' END AS county_type
    FROM (SELECT fetched_on, unit_id, max(name) AS name FROM au WHERE level = 5 GROUP BY ALL) c
    LEFT JOIN (SELECT fetched_on, substr(unit_id, 3, 2) AS code, max(name) AS name
               FROM au WHERE level = 2 GROUP BY ALL) v
      ON v.fetched_on = c.fetched_on AND v.code = substr(c.unit_id, 3, 2)
    LEFT JOIN (SELECT fetched_on, substr(unit_id, 1, 7) AS code, max(name) AS name
               FROM au WHERE level = 4 GROUP BY ALL) s
      ON s.fetched_on = c.fetched_on AND s.code = substr(c.unit_id, 1, 7)
),
appearances AS (
    SELECT *,
           lag(norm) OVER (PARTITION BY teryt_code ORDER BY fetched_on) AS prev_norm
    FROM (SELECT *, rtrim(coalesce(name, '')) || chr(0) || rtrim(coalesce(voivodeship, '')) || chr(0)
                    || rtrim(coalesce(subregion_name, '')) || chr(0) || rtrim(coalesce(county_type, '')) AS norm
          FROM classified)
),
opened AS (
    SELECT * FROM appearances WHERE prev_norm IS NULL OR prev_norm <> norm
),
dim_territory AS (
    SELECT CAST(row_number() OVER (ORDER BY fetched_on, teryt_code) AS BIGINT) AS territory_sk,
           teryt_code, name AS unit_name, 'county' AS level_name, voivodeship, subregion_code,
           subregion_name, county_type,
           CASE WHEN fetched_on = (SELECT min(fetched_on) FROM classified) THEN DATE '2010-01-01'
                ELSE fetched_on END AS valid_from,
           lead(fetched_on) OVER (PARTITION BY teryt_code ORDER BY fetched_on) AS valid_to,
           lead(fetched_on) OVER (PARTITION BY teryt_code ORDER BY fetched_on) IS NULL AS is_current
    FROM opened
),
current_territory AS (SELECT * FROM dim_territory WHERE is_current),
market_vars AS (
    SELECT * FROM variable_catalog WHERE category IN ('prices', 'transactions')
),
dim_market_type AS (
    SELECT CAST(row_number() OVER (ORDER BY label) AS INTEGER) AS market_type_sk, label AS market_type
    FROM (SELECT DISTINCT dimension_1 AS label FROM market_vars WHERE dimension_1 IS NOT NULL)
),
dim_size_range AS (
    SELECT CAST(row_number() OVER (ORDER BY sort_order, label) AS INTEGER) AS size_range_sk,
           label AS size_range, sort_order
    FROM (SELECT label,
                 CASE label WHEN 'total' THEN 1 WHEN 'up to 40 m2' THEN 2 WHEN '40.1 to 60 m2' THEN 3
                            WHEN '60.1 to 80 m2' THEN 4 WHEN 'over 80 m2' THEN 5 ELSE 9 END AS sort_order
          FROM (SELECT DISTINCT dimension_2 AS label FROM market_vars WHERE dimension_2 IS NOT NULL))
),
market_pivot AS (
    SELECT t.territory_sk, TRY_CAST(CAST(o.year AS BIGINT) * 10000 + 1231 AS INTEGER) AS date_sk, m.market_type_sk, s.size_range_sk,
           max(CASE WHEN v.measure = 'median_price_sqm' THEN o.value END) AS median_price_sqm,
           max(CASE WHEN v.measure = 'avg_price_sqm' THEN o.value END) AS avg_price_sqm,
           max(CASE WHEN v.measure = 'avg_dwelling_price' THEN o.value END) AS avg_dwelling_price,
           max(CASE WHEN v.measure = 'dwellings_sold' THEN o.value END) AS dwellings_sold,
           max(CASE WHEN v.measure = 'floor_area_sold' THEN o.value END) AS floor_area_sold,
           max(o.quality_flag) AS quality_flag
    FROM observations o
    JOIN market_vars v ON v.variable_id = o.variable_id
    JOIN current_territory t ON t.teryt_code = o.teryt_code
    JOIN dim_market_type m ON m.market_type = v.dimension_1
    JOIN dim_size_range s ON s.size_range = v.dimension_2
    GROUP BY ALL
),
fact_market AS (
    SELECT territory_sk, date_sk, market_type_sk, size_range_sk,
           CAST(CASE WHEN dwellings_sold IS NULL THEN 1 WHEN dwellings_sold < 10 THEN 2
                     WHEN dwellings_sold < 50 THEN 3 ELSE 4 END AS INTEGER) AS reliability_sk,
           CAST(median_price_sqm AS DECIMAL(12, 2)) AS median_price_sqm,
           CAST(avg_price_sqm AS DECIMAL(12, 2)) AS avg_price_sqm,
           CAST(avg_dwelling_price AS DECIMAL(14, 2)) AS avg_dwelling_price,
           CAST(trunc(dwellings_sold) AS INTEGER) AS dwellings_sold,
           CAST(floor_area_sold AS DECIMAL(14, 2)) AS floor_area_sold,
           quality_flag
    FROM market_pivot
),
context_pivot AS (
    SELECT t.territory_sk, TRY_CAST(CAST(o.year AS BIGINT) * 10000 + 1231 AS INTEGER) AS date_sk,
           max(CASE WHEN v.measure = 'avg_gross_salary' THEN o.value END) AS avg_gross_salary,
           max(CASE WHEN v.measure = 'population' THEN o.value END) AS population,
           max(CASE WHEN v.measure = 'dwellings_completed' THEN o.value END) AS dwellings_completed,
           max(CASE WHEN v.measure = 'floor_area_completed' THEN o.value END) AS floor_area_completed,
           max(CASE WHEN v.measure = 'dwellings_per_1000' THEN o.value END) AS dwellings_per_1000,
           max(CASE WHEN v.measure = 'persons_per_dwelling' THEN o.value END) AS persons_per_dwelling,
           max(CASE WHEN v.measure = 'floor_area_per_person' THEN o.value END) AS floor_area_per_person
    FROM observations o
    JOIN variable_catalog v ON v.variable_id = o.variable_id
    JOIN current_territory t ON t.teryt_code = o.teryt_code
    WHERE v.category IS NOT NULL AND v.category NOT IN ('prices', 'transactions')
    GROUP BY ALL
),
fact_context AS (
    SELECT territory_sk, date_sk,
           CAST(avg_gross_salary AS DECIMAL(12, 2)) AS avg_gross_salary,
           CAST(trunc(population) AS INTEGER) AS population,
           CAST(trunc(dwellings_completed) AS INTEGER) AS dwellings_completed,
           CAST(floor_area_completed AS DECIMAL(14, 2)) AS floor_area_completed,
           CAST(dwellings_per_1000 AS DECIMAL(10, 2)) AS dwellings_per_1000,
           CAST(persons_per_dwelling AS DECIMAL(10, 2)) AS persons_per_dwelling,
           CAST(floor_area_per_person AS DECIMAL(10, 2)) AS floor_area_per_person
    FROM context_pivot
),
years AS (SELECT CAST(range AS INTEGER) AS year FROM range(2010, 2026)),
credit AS (
    SELECT CAST(max(CASE WHEN parameter_name = 'net_to_gross' THEN parameter_value END) AS DOUBLE) AS k,
           CAST(max(CASE WHEN parameter_name = 'bank_margin' THEN parameter_value END) AS DOUBLE) AS margin,
           CAST(max(CASE WHEN parameter_name = 'min_down_payment' THEN parameter_value END) AS DOUBLE) AS dp
    FROM credit_parameter
),
total_cells AS (
    SELECT f.* FROM fact_market f
    JOIN dim_market_type m ON m.market_type_sk = f.market_type_sk AND m.market_type = 'total'
    JOIN dim_size_range s ON s.size_range_sk = f.size_range_sk AND s.size_range = 'total'
),
panel AS (
    SELECT t.territory_sk, t.teryt_code, t.unit_name, t.voivodeship, t.subregion_code, t.subregion_name,
           t.county_type, y.year,
           CAST(c.median_price_sqm AS DOUBLE) AS price,
           CAST(c.avg_price_sqm AS DOUBLE) AS avg_price,
           c.dwellings_sold,
           CAST(c.floor_area_sold AS DOUBLE) AS floor_area_sold,
           c.reliability_sk,
           c.territory_sk IS NOT NULL AS has_cell,
           CAST(x.avg_gross_salary AS DOUBLE) AS gross_salary,
           x.population, x.dwellings_completed,
           CAST(x.dwellings_per_1000 AS DOUBLE) AS dwellings_per_1000
    FROM current_territory t CROSS JOIN years y
    LEFT JOIN total_cells c ON c.territory_sk = t.territory_sk AND c.date_sk = y.year * 10000 + 1231
    LEFT JOIN fact_context x ON x.territory_sk = t.territory_sk AND x.date_sk = y.year * 10000 + 1231
),
national AS (
    SELECT year,
           CASE WHEN count(price) > 0 THEN median(coalesce(price, 0.0)) END AS m,
           avg(gross_salary) AS g,
           sum(dwellings_sold) AS sold
    FROM panel GROUP BY year
)
