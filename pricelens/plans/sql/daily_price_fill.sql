SELECT
    website, category, brand, model, processor, ram, storage,
    scraping_date + age_days AS price_date, price::DOUBLE AS price, age_days
FROM (SELECT *, unnest(range(8))::INTEGER AS age_days FROM ${day_prices})
WHERE age_days = 0 OR scraping_date + age_days < next_date
