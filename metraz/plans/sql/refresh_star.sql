SELECT 'observations' AS table_name, count(*) AS row_count FROM observations
UNION ALL SELECT 'dim_territory', count(*) FROM dim_territory
UNION ALL SELECT 'dim_date', count(*) FROM range(DATE '2010-01-01', DATE '2026-01-01', INTERVAL 1 DAY)
UNION ALL SELECT 'dim_market_type', count(*) FROM dim_market_type
UNION ALL SELECT 'dim_size_range', count(*) FROM dim_size_range
UNION ALL SELECT 'dim_reliability', 4
UNION ALL SELECT 'fact_market', count(*) FROM fact_market
UNION ALL SELECT 'fact_context', count(*) FROM fact_context
UNION ALL SELECT 'param_credit', count(*) FROM credit_parameter
