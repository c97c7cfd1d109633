SELECT 2024 AS year, n.m AS national_median_price_sqm, (coalesce(n.m, 0) - p.m) / NULLIF(p.m, 0) AS national_price_yoy_pct
FROM (SELECT 1) x LEFT JOIN national n ON n.year = 2024 LEFT JOIN national p ON p.year = 2023
