SELECT t.teryt_code, f.date_sk // 10000 AS year, s.size_range, s.sort_order,
       CAST(f.median_price_sqm AS DOUBLE) AS median_price_sqm, f.dwellings_sold
FROM fact_market f JOIN dim_territory t USING (territory_sk) JOIN dim_market_type m USING (market_type_sk)
JOIN dim_size_range s USING (size_range_sk) WHERE m.market_type = 'total'
ORDER BY t.teryt_code, year, s.sort_order, s.size_range
