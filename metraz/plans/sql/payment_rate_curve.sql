WITH a AS (SELECT CAST(range / 10000.0 AS DECIMAL(6, 4)) AS rate FROM range(0, 1201, 5))
SELECT teryt_code, rate,
       CASE WHEN (CAST(rate AS DOUBLE) + margin) / 12 > 0
            THEN price * 50 * (1 - dp) * ((CAST(rate AS DOUBLE) + margin) / 12)
                 / NULLIF(1 - power(1 + (CAST(rate AS DOUBLE) + margin) / 12, -300), 0)
            WHEN (CAST(rate AS DOUBLE) + margin) IS NOT NULL THEN price * 50 * (1 - dp) / 300 END AS monthly_payment
FROM panel CROSS JOIN credit CROSS JOIN a WHERE year = 2024
