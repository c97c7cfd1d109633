SELECT p.teryt_code, p.year, CAST(p.dwellings_sold AS BIGINT) AS dwellings_sold, p.floor_area_sold,
       CAST(q.dwellings_sold AS BIGINT) AS dwellings_sold_py,
       (coalesce(p.dwellings_sold, 0) - q.dwellings_sold) / NULLIF(q.dwellings_sold, 0) AS dwellings_sold_yoy_pct,
       p.dwellings_sold / NULLIF(n.sold, 0) AS national_share_pct
FROM panel p LEFT JOIN panel q ON q.teryt_code = p.teryt_code AND q.year = p.year - 1
JOIN national n ON n.year = p.year
