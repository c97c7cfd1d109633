SELECT p.year, d.voivodeship, d.subregion_code, d.subregion_name, count(*) AS counties,
       sum(p.dwellings_sold) AS dwellings_sold, sum(p.population) AS population
FROM panel p
LEFT JOIN dim_territory d ON d.teryt_code = p.teryt_code AND d.valid_from <= make_date(p.year, 12, 31)
     AND (d.valid_to IS NULL OR d.valid_to > make_date(p.year, 12, 31))
GROUP BY ALL
