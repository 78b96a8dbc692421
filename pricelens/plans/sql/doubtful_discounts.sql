WITH day_offers AS (
    SELECT * FROM price_history
    WHERE price > 0
    QUALIFY row_number() OVER (
        PARTITION BY website, category, brand, model, processor, ram, storage, scraping_date ORDER BY price, offer_id
    ) = 1
)
SELECT
    offer_id, website, category, brand, model, processor, ram, storage, scraping_date, price::DOUBLE AS price,
    min(price::DOUBLE) OVER (series RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prior_low
FROM day_offers
WINDOW series AS (PARTITION BY website, category, brand, model, processor, ram, storage ORDER BY scraping_date)
QUALIFY promotion = 'discount' AND lag(promotion) OVER series != 'discount' AND price::DOUBLE >= prior_low
