SELECT t.teryt_code, t.unit_name, t.voivodeship, f.date_sk // 10000 AS year, m.market_type, s.size_range,
       r.reliability, f.median_price_sqm, f.avg_price_sqm, f.avg_dwelling_price, f.dwellings_sold, f.floor_area_sold, f.quality_flag
FROM fact_market f JOIN dim_territory t USING (territory_sk) JOIN dim_market_type m USING (market_type_sk)
JOIN dim_size_range s USING (size_range_sk)
JOIN (VALUES (1, 'unknown'), (2, 'low'), (3, 'medium'), (4, 'high')) r(reliability_sk, reliability) USING (reliability_sk)
