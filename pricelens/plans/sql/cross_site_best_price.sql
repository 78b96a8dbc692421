SELECT
    category, brand, model, processor, ram, storage, scraping_date, count(*) AS n_websites,
    first(website ORDER BY price, website) AS best_website,
    min(price)::DOUBLE AS best_price, max(price)::DOUBLE AS worst_price, (max(price) - min(price))::DOUBLE AS saving,
    list(price ORDER BY price)[2] = min(price) AS is_tie
FROM ${day_prices}
WHERE model NOT IN ('', 'nan')
GROUP BY ALL
HAVING count(*) > 1
