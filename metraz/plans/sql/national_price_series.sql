SELECT n.year, n.m AS national_median_price_sqm, p.m AS national_median_price_sqm_py,
       (coalesce(n.m, 0) - p.m) / NULLIF(p.m, 0) AS national_price_yoy_pct,
       (coalesce(n.m, 0) - b.m) / NULLIF(b.m, 0) AS price_change_since_2010_pct
FROM national n LEFT JOIN national p ON p.year = n.year - 1 CROSS JOIN (SELECT m FROM national WHERE year = 2010) b
