SELECT teryt_code, year,
       CASE WHEN dwellings_sold IS NOT NULL AND dwellings_sold < 10 THEN 1 ELSE 0 END AS small_sample_flag,
       CASE WHEN has_cell THEN CASE reliability_sk WHEN 1 THEN 'unknown' WHEN 2 THEN 'low' WHEN 3 THEN 'medium' WHEN 4 THEN 'high' END END AS reliability,
       CASE WHEN dwellings_sold IS NOT NULL AND dwellings_sold < 10 THEN '#5A6472'
            WHEN coalesce(price * 50 / NULLIF(gross_salary * k * 12, 0), 0) > 10 THEN '#D1495B'
            WHEN coalesce(price * 50 / NULLIF(gross_salary * k * 12, 0), 0) < 5 THEN '#3BA99C'
            ELSE '#E8C547' END AS rank_colour
FROM panel CROSS JOIN credit
