WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY website, category, brand, model, processor, ram, storage ORDER BY scraping_date)
        - row_number() OVER (
            PARTITION BY website, category, brand, model, processor, ram, storage, price, promotion
            ORDER BY scraping_date
        ) AS stretch
    FROM ${price_history_compact}
)
SELECT
    website, category, brand, model, processor, ram, storage,
    min(scraping_date) AS valid_from, max(scraping_date) AS last_seen,
    lead(min(scraping_date)) OVER (
        PARTITION BY website, category, brand, model, processor, ram, storage ORDER BY min(scraping_date)
    ) AS valid_to,
    price, promotion, count(*) AS n_days
FROM numbered
GROUP BY website, category, brand, model, processor, ram, storage, price, promotion, stretch
