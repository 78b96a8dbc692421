SELECT
    website, category, brand, model, processor, ram, storage, offer_id, price::DOUBLE AS price, promotion,
    min(scraping_date) OVER series AS first_seen, scraping_date AS last_seen,
    min(price::DOUBLE) OVER series AS lowest_price, count(*) OVER series AS n_offers
FROM price_history
WINDOW series AS (PARTITION BY website, category, brand, model, processor, ram, storage)
QUALIFY row_number() OVER (series ORDER BY scraping_date DESC, price, offer_id) = 1
