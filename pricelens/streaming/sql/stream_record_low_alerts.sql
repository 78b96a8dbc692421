SELECT
    website, category, brand, model, processor, ram, storage, scraping_date,
    price::DOUBLE AS price, (min(days.price) OVER earlier)::DOUBLE AS previous_low
FROM ${day_prices} AS days
WINDOW earlier AS (
    PARTITION BY website, category, brand, model, processor, ram, storage
    ORDER BY scraping_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY days.price * 10 <= min(days.price) OVER earlier * 9
