SELECT year, CASE WHEN count(gross_salary) > 0 THEN median(coalesce(gross_salary, 0.0)) END AS median_salary_line,
       CASE WHEN count(price) > 0 THEN median(coalesce(price, 0.0)) END AS median_price_line
FROM panel GROUP BY year
