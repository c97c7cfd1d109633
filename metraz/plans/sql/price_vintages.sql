WITH dates AS (SELECT DISTINCT ingestion_date AS vintage FROM landing_docs),
known AS (
    SELECT d.vintage, e.year, e.teryt_code, CASE WHEN e.is_value THEN e.val END AS price
    FROM dates d
    JOIN (SELECT e.* FROM enriched e JOIN market_vars v ON v.variable_id = e.variable_id
          WHERE v.measure = 'median_price_sqm' AND v.dimension_1 = 'total' AND v.dimension_2 = 'total') e
      ON e.ingestion_date <= d.vintage
    QUALIFY row_number() OVER (
        PARTITION BY d.vintage, e.teryt_code, e.year, e.variable_id
        ORDER BY e.ingestion_date DESC, e.attribute_id DESC NULLS LAST, e.val DESC NULLS LAST) = 1
),
prices AS (
    SELECT d.vintage, y.year, t.teryt_code, CAST(CAST(max(k.price) AS DECIMAL(12, 2)) AS DOUBLE) AS price
    FROM dates d CROSS JOIN years y CROSS JOIN current_territory t
    LEFT JOIN known k ON k.vintage = d.vintage AND k.year = y.year AND k.teryt_code = t.teryt_code
    GROUP BY ALL
),
series AS (
    SELECT vintage, year, CASE WHEN count(price) > 0 THEN median(coalesce(price, 0.0)) END AS m, count(price) AS n
    FROM prices GROUP BY ALL
)
SELECT vintage AS ingestion_date, year, m AS national_median_price_sqm,
       m - lag(m) OVER (PARTITION BY year ORDER BY vintage) AS revision, n AS counties_with_price
FROM series
