WITH chosen AS (SELECT * FROM current_territory WHERE county_type = 'rural'),
scopes AS (
    SELECT 'country' AS level, CAST(NULL AS VARCHAR) AS code, territory_sk FROM current_territory
    UNION ALL SELECT 'selection', NULL, territory_sk FROM chosen
    UNION ALL SELECT 'voivodeship', voivodeship, territory_sk FROM chosen
    UNION ALL SELECT 'county', teryt_code, territory_sk FROM chosen
),
labelled AS (
    SELECT f.*, m.market_type, z.size_range FROM fact_market f
    JOIN dim_market_type m USING (market_type_sk) JOIN dim_size_range z USING (size_range_sk)
),
cells AS (
    SELECT s.level, s.code, y.year,
           CASE WHEN count(f.median_price_sqm) > 0 THEN median(coalesce(CAST(f.median_price_sqm AS DOUBLE), 0.0)) END AS p,
           sum(f.dwellings_sold) AS sold, avg(CAST(x.avg_gross_salary AS DOUBLE)) AS g,
           CASE WHEN min(f.reliability_sk) = max(f.reliability_sk) THEN max(f.reliability_sk) END AS band
    FROM scopes s CROSS JOIN years y
    LEFT JOIN labelled f ON f.territory_sk = s.territory_sk AND f.date_sk = y.year * 10000 + 1231
         AND f.market_type = 'primary' AND f.size_range = 'total'
    LEFT JOIN fact_context x ON x.territory_sk = s.territory_sk AND x.date_sk = y.year * 10000 + 1231
    GROUP BY ALL
),
dearest AS (
    SELECT s.level, s.code, y.year, CAST(max(f.median_price_sqm) FILTER (f.market_type = 'primary') AS DOUBLE) AS new_build,
           CAST(max(f.median_price_sqm) FILTER (f.market_type = 'secondary') AS DOUBLE) AS resale
    FROM scopes s CROSS JOIN years y
    JOIN labelled f ON f.territory_sk = s.territory_sk AND f.date_sk = y.year * 10000 + 1231 AND f.size_range = 'total'
    GROUP BY ALL
),
scored AS (SELECT c.*, g * k / NULLIF(p, 0) AS a, p * 50 / NULLIF(g * k * 12, 0) AS work FROM cells c CROSS JOIN credit),
ranks AS (
    SELECT code, year, CAST(dense_rank() OVER (PARTITION BY year ORDER BY p DESC) AS INTEGER) AS price_rank
    FROM cells WHERE level = 'county' AND p IS NOT NULL
)
SELECT c.level, c.code, c.year, c.p AS price_sqm,
       (coalesce(c.p, 0) - b.p) / NULLIF(b.p, 0) AS price_yoy_pct,
       (coalesce(c.p, 0) - o.p) / NULLIF(o.p, 0) AS price_since_2010_pct, r.price_rank,
       (coalesce(d.new_build, 0) - d.resale) / NULLIF(d.resale, 0) AS primary_premium_pct,
       c.sold AS dwellings_sold, (coalesce(c.sold, 0) - b.sold) / NULLIF(b.sold, 0) AS sales_yoy_pct,
       c.sold / NULLIF(n.sold, 0) AS national_share_pct, c.g AS gross_salary, c.a AS sqm_per_monthly_salary,
       c.work AS years_of_work, 100 * c.a / NULLIF(n.a, 0) AS affordability_index,
       CASE c.band WHEN 1 THEN 'unknown' WHEN 2 THEN 'low' WHEN 3 THEN 'medium' WHEN 4 THEN 'high' END AS reliability,
       CASE WHEN c.sold < 10 THEN '#5A6472' WHEN coalesce(c.work, 0) > 10 THEN '#D1495B'
            WHEN coalesce(c.work, 0) < 5 THEN '#3BA99C' ELSE '#E8C547' END AS rank_colour
FROM scored c
LEFT JOIN scored b ON b.level = c.level AND b.code IS NOT DISTINCT FROM c.code AND b.year = c.year - 1
LEFT JOIN scored o ON o.level = c.level AND o.code IS NOT DISTINCT FROM c.code AND o.year = 2010
LEFT JOIN dearest d ON d.level = c.level AND d.code IS NOT DISTINCT FROM c.code AND d.year = c.year
LEFT JOIN ranks r ON c.level = 'county' AND r.code = c.code AND r.year = c.year
JOIN scored n ON n.level = 'country' AND n.year = c.year
WHERE c.level <> 'country' AND c.year BETWEEN 2015 AND 2024
