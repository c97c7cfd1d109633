WITH b AS (SELECT teryt_code, year, gross_salary, k, price * 50 AS property_price,
       price * 50 * (1 - dp) AS loan_amount,
       CASE WHEN (0.0575 + margin) / 12 > 0
            THEN price * 50 * (1 - dp) * ((0.0575 + margin) / 12) / NULLIF(1 - power(1 + (0.0575 + margin) / 12, -12 * 25), 0)
            WHEN (0.0575 + margin) IS NOT NULL THEN price * 50 * (1 - dp) / NULLIF(12 * 25, 0) END AS monthly_payment
FROM panel CROSS JOIN credit)
SELECT teryt_code, year, property_price, loan_amount, monthly_payment,
       monthly_payment / NULLIF(gross_salary * k, 0) AS payment_to_income,
       CASE WHEN coalesce(monthly_payment / NULLIF(gross_salary * k, 0), 0) > 0.5 THEN '#D1495B'
            WHEN coalesce(monthly_payment / NULLIF(gross_salary * k, 0), 0) > 0.35 THEN '#E08A3C' ELSE '#3BA99C' END AS pti_colour
FROM b
