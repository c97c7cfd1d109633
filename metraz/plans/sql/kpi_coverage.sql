SELECT 2024 AS year, c.completeness_pct, c.counties_with_gaps
FROM (SELECT 1) x LEFT JOIN (SELECT year, count(price) / NULLIF(count(*) FILTER (WHERE has_cell), 0) AS completeness_pct,
       count(*) FILTER (WHERE price IS NULL) AS counties_with_gaps FROM panel GROUP BY year) c ON c.year = 2024
