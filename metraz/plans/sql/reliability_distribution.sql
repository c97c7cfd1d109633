SELECT y.year, r.reliability, count(f.reliability_sk) AS cells
FROM (SELECT DISTINCT date_sk // 10000 AS year FROM fact_market) y
CROSS JOIN (VALUES (1, 'unknown'), (2, 'low'), (3, 'medium'), (4, 'high')) r(reliability_sk, reliability)
LEFT JOIN fact_market f ON f.date_sk // 10000 = y.year AND f.reliability_sk = r.reliability_sk
GROUP BY y.year, r.reliability
