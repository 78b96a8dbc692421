SELECT
    website, category, brand, model, processor, ram, storage, scraping_date,
    offer_id, price::DOUBLE AS price, promotion, count(*) OVER same_day AS n_merged
FROM price_history
WINDOW same_day AS (PARTITION BY website, category, brand, model, processor, ram, storage, scraping_date)
QUALIFY row_number() OVER (same_day ORDER BY price, offer_id) = 1
