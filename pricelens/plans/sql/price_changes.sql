SELECT
    website, category, brand, model, processor, ram, storage, scraping_date,
    price::DOUBLE AS price, previous_date, previous_price::DOUBLE AS previous_price,
    (days.price - days.previous_price)::DOUBLE AS price_change,
    (days.price * 100)::DOUBLE / (days.previous_price * 100)::DOUBLE AS price_ratio
FROM ${day_prices} AS days
WHERE days.price != days.previous_price
