WITH g AS (
    SELECT CAST(r.range / 10000.0 AS DECIMAL(6, 4)) AS rate, CAST(d.range / 10000.0 AS DECIMAL(6, 4)) AS down_payment,
           CAST(y.range AS INTEGER) AS loan_years, CAST(a.range AS INTEGER) AS floor_area
    FROM range(0, 1201, 25) r, range(1000, 5001, 500) d, range(15, 36, 5) y, range(25, 121, 5) a),
b AS (SELECT teryt_code, rate, down_payment, loan_years, floor_area, gross_salary, k,
             price * floor_area AS property_price,
       price * floor_area * (1 - CAST(down_payment AS DOUBLE)) AS loan_amount,
       CASE WHEN (CAST(rate AS DOUBLE) + margin) / 12 > 0
            THEN price * floor_area * (1 - CAST(down_payment AS DOUBLE)) * ((CAST(rate AS DOUBLE) + margin) / 12) / NULLIF(1 - power(1 + (CAST(rate AS DOUBLE) + margin) / 12, -12 * loan_years), 0)
            WHEN (CAST(rate AS DOUBLE) + margin) IS NOT NULL THEN price * floor_area * (1 - CAST(down_payment AS DOUBLE)) / NULLIF(12 * loan_years, 0) END AS monthly_payment
      FROM panel CROSS JOIN credit CROSS JOIN g WHERE year = 2024)
SELECT teryt_code, rate, down_payment, loan_years, floor_area, property_price, loan_amount, monthly_payment,
       monthly_payment / NULLIF(gross_salary * k, 0) AS payment_to_income,
       CASE WHEN coalesce(monthly_payment / NULLIF(gross_salary * k, 0), 0) > 0.5 THEN '#D1495B'
            WHEN coalesce(monthly_payment / NULLIF(gross_salary * k, 0), 0) > 0.35 THEN '#E08A3C' ELSE '#3BA99C' END AS pti_colour
FROM b
