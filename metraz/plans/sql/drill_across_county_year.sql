SELECT teryt_code, year, price AS median_price_sqm, dwellings_sold, gross_salary AS avg_gross_salary,
       population, dwellings_completed FROM panel
