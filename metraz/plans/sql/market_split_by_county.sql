SELECT t.teryt_code, x.date_sk // 10000 AS year, x.primary_price_sqm, x.secondary_price_sqm,
       x.primary_sold, x.secondary_sold, x.primary_sold / NULLIF(x.total_sold, 0) AS primary_sales_share
FROM (SELECT f.territory_sk, f.date_sk,
        max(CASE WHEN m.market_type = 'primary' THEN CAST(f.median_price_sqm AS DOUBLE) END) AS primary_price_sqm,
        max(CASE WHEN m.market_type = 'secondary' THEN CAST(f.median_price_sqm AS DOUBLE) END) AS secondary_price_sqm,
        max(CASE WHEN m.market_type = 'primary' THEN f.dwellings_sold END) AS primary_sold,
        max(CASE WHEN m.market_type = 'secondary' THEN f.dwellings_sold END) AS secondary_sold,
        max(CASE WHEN m.market_type = 'total' THEN f.dwellings_sold END) AS total_sold
 FROM fact_market f JOIN dim_market_type m USING (market_type_sk)
 JOIN dim_size_range s USING (size_range_sk) WHERE s.size_range = 'total' GROUP BY ALL) x JOIN dim_territory t USING (territory_sk)
