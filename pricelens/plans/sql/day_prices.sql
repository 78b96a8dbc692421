-- The lowest positive price of each product, website and day, with the sightings before and after.
SELECT
    website, category, brand, model, processor, ram, storage, scraping_date, min(price) AS price,
    lag(scraping_date) OVER series AS previous_date,
    lag(min(price)) OVER series AS previous_price,
    lead(scraping_date) OVER series AS next_date
FROM price_history
WHERE price > 0
GROUP BY website, category, brand, model, processor, ram, storage, scraping_date
WINDOW series AS (PARTITION BY website, category, brand, model, processor, ram, storage ORDER BY scraping_date)
