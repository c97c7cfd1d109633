SELECT teryt_code, unit_name, price AS median_price_sqm,
       CASE WHEN dwellings_sold IS NOT NULL AND dwellings_sold < 10 THEN 1 ELSE 0 END AS small_sample_flag
FROM panel WHERE year = 2024 AND price IS NOT NULL ORDER BY price ASC, teryt_code LIMIT 6
