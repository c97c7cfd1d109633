SELECT * FROM fact_market
