SELECT 2024 AS year, n.g AS gross_salary, (coalesce(n.g, 0) - p.g) / NULLIF(p.g, 0) AS salary_yoy_pct
FROM (SELECT 1) x LEFT JOIN national n ON n.year = 2024 LEFT JOIN national p ON p.year = 2023
