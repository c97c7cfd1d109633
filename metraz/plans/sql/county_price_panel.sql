SELECT p.teryt_code, p.year, p.price AS median_price_sqm, p.avg_price AS avg_price_sqm,
       q.price AS median_price_sqm_py,
       (coalesce(p.price, 0) - q.price) / NULLIF(q.price, 0) AS price_yoy_pct,
       CASE WHEN p.price IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY p.year ORDER BY p.price DESC NULLS LAST) AS INTEGER) END AS price_rank
FROM panel p LEFT JOIN panel q ON q.teryt_code = p.teryt_code AND q.year = p.year - 1
