SELECT
    category, ram, storage,
    row_number() OVER (
        PARTITION BY category, ram, storage ORDER BY price, website, brand, model, processor
    )::INTEGER AS price_rank,
    website, brand, model, processor, scraping_date, price::DOUBLE AS price
FROM ${day_prices}
WHERE next_date IS NULL AND scraping_date >= (SELECT max(scraping_date) - 6 FROM price_history WHERE price > 0)
QUALIFY price_rank <= 5
