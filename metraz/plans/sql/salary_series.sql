SELECT n.year, n.g AS gross_salary, p.g AS gross_salary_py,
       (coalesce(n.g, 0) - p.g) / NULLIF(p.g, 0) AS salary_yoy_pct
FROM national n LEFT JOIN national p ON p.year = n.year - 1
