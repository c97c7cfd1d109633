SELECT * FROM dim_market_type
