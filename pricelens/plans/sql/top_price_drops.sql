SELECT
    category, date_trunc('week', scraping_date)::DATE AS week_start,
    row_number() OVER (
        PARTITION BY category, date_trunc('week', scraping_date)
        ORDER BY price_ratio, scraping_date, website, brand, model, processor, ram, storage
    )::INTEGER AS drop_rank,
    website, brand, model, processor, ram, storage, scraping_date, price, previous_price, price_ratio
FROM ${price_changes}
WHERE price_change < 0
QUALIFY drop_rank <= 10
