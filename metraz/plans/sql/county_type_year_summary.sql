SELECT county_type, year, count(*) AS counties, year AS selected_year,
       CASE WHEN count(*) = 1 THEN max(price) END AS median_price_sqm,
       CASE WHEN count(*) = 1 THEN max(price)
            WHEN count(price) > 0 THEN median(coalesce(price, 0.0)) END AS price_sqm,
       CASE WHEN count(*) = 1 THEN max(avg_price) END AS avg_price_sqm,
       CAST(sum(dwellings_sold) AS BIGINT) AS dwellings_sold,
       sum(floor_area_sold) AS floor_area_sold,
       sum(dwellings_sold) / NULLIF(any_value(n.sold), 0) AS national_share_pct,
       CASE WHEN sum(dwellings_sold) IS NOT NULL AND sum(dwellings_sold) < 10 THEN 1 ELSE 0 END AS small_sample_flag,
       avg(gross_salary) AS gross_salary,
       CAST(sum(population) AS BIGINT) AS population,
       CAST(sum(dwellings_completed) AS BIGINT) AS dwellings_completed,
       avg(dwellings_per_1000) AS dwellings_per_1000,
       count(price) / NULLIF(count(*) FILTER (WHERE has_cell), 0) AS completeness_pct,
       count(*) FILTER (WHERE price IS NULL) AS counties_with_gaps
FROM panel JOIN national n USING (year)
GROUP BY county_type, year
