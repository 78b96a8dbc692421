SELECT
    category, one.website AS first_website, other.website AS second_website, count(*) AS n_matches,
    count(*) FILTER (one.price < other.price) AS first_cheaper,
    count(*) FILTER (one.price > other.price) AS second_cheaper,
    count(*) FILTER (one.price = other.price) AS n_ties,
    exp(avg(ln(one.price::DOUBLE / other.price::DOUBLE))) AS price_ratio
FROM ${day_prices} AS one
JOIN ${day_prices} AS other USING (category, brand, model, processor, ram, storage, scraping_date)
WHERE one.website < other.website AND model NOT IN ('', 'nan')
GROUP BY ALL
