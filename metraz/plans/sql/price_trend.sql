SELECT year, m AS national_median_price_sqm FROM national
