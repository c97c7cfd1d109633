WITH r AS (
    SELECT voivodeship, year, CASE WHEN count(price) > 0 THEN median(coalesce(price, 0.0)) END AS m, avg(gross_salary) AS g
    FROM panel GROUP BY voivodeship, year)
SELECT r.voivodeship, r.year, r.m / NULLIF(b.m, 0) AS price_ratio, r.g / NULLIF(b.g, 0) AS salary_ratio,
       (r.m / NULLIF(b.m, 0)) / NULLIF(r.g / NULLIF(b.g, 0), 0) AS growth_ratio
FROM r LEFT JOIN r b ON b.voivodeship IS NOT DISTINCT FROM r.voivodeship AND b.year = 2010
