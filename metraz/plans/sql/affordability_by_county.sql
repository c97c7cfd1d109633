SELECT teryt_code, year, gross_salary, gross_salary * k AS net_salary,
       gross_salary * k / NULLIF(price, 0) AS sqm_per_monthly_salary,
       price * 50 / NULLIF(gross_salary * k * 12, 0) AS years_of_work
FROM panel CROSS JOIN credit
