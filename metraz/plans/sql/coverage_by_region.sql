SELECT voivodeship, year, count(price) / NULLIF(count(*) FILTER (WHERE has_cell), 0) AS completeness_pct,
       count(*) FILTER (WHERE price IS NULL) AS counties_with_gaps FROM panel GROUP BY voivodeship, year
