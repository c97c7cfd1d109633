SELECT p.voivodeship, p.year,
       CASE WHEN count(p.price) > 0 THEN median(coalesce(p.price, 0.0)) END AS median_price_sqm,
       CAST(sum(p.dwellings_sold) AS BIGINT) AS dwellings_sold, sum(p.floor_area_sold) AS floor_area_sold,
       sum(p.dwellings_sold) / NULLIF(any_value(n.sold), 0) AS national_share_pct,
       avg(p.gross_salary) AS gross_salary, CAST(sum(p.population) AS BIGINT) AS population,
       CAST(sum(p.dwellings_completed) AS BIGINT) AS dwellings_completed, avg(p.dwellings_per_1000) AS dwellings_per_1000
FROM panel p JOIN national n ON n.year = p.year GROUP BY p.voivodeship, p.year
