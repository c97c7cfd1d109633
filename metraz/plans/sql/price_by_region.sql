SELECT voivodeship, CASE WHEN count(price) > 0 THEN median(coalesce(price, 0.0)) END AS median_price_sqm
FROM panel WHERE year = 2024 GROUP BY voivodeship ORDER BY median_price_sqm DESC NULLS LAST, voivodeship ASC NULLS FIRST
