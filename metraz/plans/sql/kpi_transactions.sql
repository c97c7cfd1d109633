SELECT 2024 AS year, CAST(n.sold AS BIGINT) AS dwellings_sold,
       (coalesce(n.sold, 0) - p.sold) / NULLIF(p.sold, 0) AS dwellings_sold_yoy_pct
FROM (SELECT 1) x LEFT JOIN national n ON n.year = 2024 LEFT JOIN national p ON p.year = 2023
