SELECT 2024 AS year, n.g * c.k / NULLIF(n.m, 0) AS sqm_per_monthly_salary,
       n.m * 50 / NULLIF(n.g * c.k * 12, 0) AS years_of_work
FROM (SELECT 1) x LEFT JOIN national n ON n.year = 2024 CROSS JOIN credit c
