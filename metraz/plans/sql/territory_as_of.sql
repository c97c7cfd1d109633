SELECT * FROM dim_territory
WHERE valid_from <= DATE '2022-06-30' AND (valid_to IS NULL OR valid_to > DATE '2022-06-30')
