WITH scopes AS (
    SELECT 'country' AS level, CAST(NULL AS VARCHAR) AS code, territory_sk FROM current_territory
    UNION ALL SELECT 'voivodeship', voivodeship, territory_sk FROM current_territory
    UNION ALL SELECT 'subregion', subregion_code, territory_sk FROM current_territory
    UNION ALL SELECT 'county', teryt_code, territory_sk FROM current_territory
),
cells AS (
    SELECT s.level, s.code, y.year, m.market_type, z.size_range,
           CASE WHEN count(f.median_price_sqm) > 0
                THEN median(coalesce(CAST(f.median_price_sqm AS DOUBLE), 0.0)) END AS p,
           sum(f.dwellings_sold) AS sold, avg(CAST(x.avg_gross_salary AS DOUBLE)) AS g
    FROM scopes s CROSS JOIN years y CROSS JOIN dim_market_type m CROSS JOIN dim_size_range z
    LEFT JOIN fact_market f ON f.territory_sk = s.territory_sk AND f.date_sk = y.year * 10000 + 1231
         AND f.market_type_sk = m.market_type_sk AND f.size_range_sk = z.size_range_sk
    LEFT JOIN fact_context x ON x.territory_sk = s.territory_sk AND x.date_sk = y.year * 10000 + 1231
    GROUP BY ALL
),
scored AS (SELECT c.*, g * k / NULLIF(p, 0) AS a, k FROM cells c CROSS JOIN credit)
SELECT c.level, c.code, c.year, c.market_type, c.size_range, c.p AS price_sqm,
       (coalesce(c.p, 0) - b.p) / NULLIF(b.p, 0) AS price_yoy_pct,
       (coalesce(c.p, 0) - o.p) / NULLIF(o.p, 0) AS price_since_2010_pct,
       c.sold AS dwellings_sold, (coalesce(c.sold, 0) - b.sold) / NULLIF(b.sold, 0) AS sales_yoy_pct,
       c.sold / NULLIF(n.sold, 0) AS national_share_pct, c.g AS gross_salary,
       c.a AS sqm_per_monthly_salary, c.p * 50 / NULLIF(c.g * c.k * 12, 0) AS years_of_work,
       100 * c.a / NULLIF(n.a, 0) AS affordability_index
FROM scored c
LEFT JOIN scored b ON b.level = c.level AND b.code IS NOT DISTINCT FROM c.code AND b.year = c.year - 1
     AND b.market_type = c.market_type AND b.size_range = c.size_range
LEFT JOIN scored o ON o.level = c.level AND o.code IS NOT DISTINCT FROM c.code AND o.year = 2010
     AND o.market_type = c.market_type AND o.size_range = c.size_range
JOIN scored n ON n.level = 'country' AND n.year = c.year AND n.market_type = c.market_type AND n.size_range = c.size_range
