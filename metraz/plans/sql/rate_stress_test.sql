WITH rates AS (SELECT CAST(range * 0.0025 AS DECIMAL(6, 4)) AS rate FROM range(0, 49)),
loans AS (
    SELECT year, rate, population, gross_salary * k AS net, price * 50 * (1 - dp) AS loan,
           (CAST(rate AS DOUBLE) + margin) / 12 AS r
    FROM panel CROSS JOIN credit CROSS JOIN rates
),
ratios AS (
    SELECT year, rate, population,
           CASE WHEN r > 0 THEN loan * r / (1 - power(1 + r, -300)) WHEN r IS NOT NULL THEN loan / 300 END
           / NULLIF(net, 0) AS ratio
    FROM loans
)
SELECT year, rate, count(*) FILTER (ratio > 0.5) AS high_counties,
       count(*) FILTER (ratio > 0.35 AND ratio <= 0.5) AS medium_counties,
       count(*) FILTER (ratio <= 0.35) AS low_counties,
       count(*) FILTER (ratio IS NULL) AS unscored_counties,
       coalesce(sum(population) FILTER (ratio > 0.5), 0) AS high_population
FROM ratios GROUP BY year, rate
