SELECT
    category, website, scraping_date, count(*) AS n, avg(price) AS mean_price,
    min(price)::DOUBLE AS min_price, max(price)::DOUBLE AS max_price,
    count(*) FILTER (promotion = 'discount') AS n_discounted
FROM price_history
GROUP BY category, website, scraping_date
