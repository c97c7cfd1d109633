WITH settings AS (
    SELECT scenario_id, coalesce(CAST(rate AS DOUBLE), 0.0575) AS rate, coalesce(CAST(down_payment AS DOUBLE), dp) AS share,
           coalesce(loan_years, 25) * 12 AS n, coalesce(floor_area, 50) AS area, margin, k
    FROM loan_scenarios CROSS JOIN credit
),
loans AS (
    SELECT scenario_id, n, price * area * (1 - share) AS loan, (rate + margin) / 12 AS r, gross_salary * k AS net
    FROM settings CROSS JOIN (SELECT * FROM panel WHERE year = 2024)
),
ratios AS (
    SELECT scenario_id,
           CASE WHEN r > 0 THEN loan * r / NULLIF(1 - power(1 + r, -n), 0) WHEN r IS NOT NULL THEN loan / NULLIF(n, 0) END
           / NULLIF(net, 0) AS ratio
    FROM loans
)
SELECT scenario_id, count(*) FILTER (ratio > 0.5) AS high_counties,
       count(*) FILTER (ratio > 0.35 AND ratio <= 0.5) AS medium_counties,
       count(*) FILTER (ratio <= 0.35) AS low_counties,
       count(*) FILTER (ratio IS NULL) AS unscored_counties,
       min(ratio) AS lowest_payment_to_income
FROM ratios GROUP BY scenario_id
