WITH r AS (
    SELECT voivodeship, year, avg(gross_salary) * any_value(k) /
           NULLIF(CASE WHEN count(price) > 0 THEN median(coalesce(price, 0.0)) END, 0) AS a
    FROM panel CROSS JOIN credit GROUP BY voivodeship, year),
n AS (SELECT year, g * k / NULLIF(m, 0) AS a FROM national CROSS JOIN credit)
SELECT r.voivodeship, r.year, r.a AS region_sqm_per_salary, n.a AS national_sqm_per_salary,
       100 * r.a / NULLIF(n.a, 0) AS affordability_index
FROM r JOIN n USING (year)
