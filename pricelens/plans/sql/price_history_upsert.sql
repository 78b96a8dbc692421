WITH incoming AS (
    SELECT * REPLACE (real_date AS scraping_date) FROM ${cleaned_offers} WHERE real_date IS NOT NULL
)
SELECT
    website, category, brand, model, processor, ram, storage, scraping_date,
    least(incoming.price, archived.price)::DOUBLE AS price,
    if(archived.price IS NULL OR incoming.price < archived.price, incoming.promotion, archived.promotion) AS promotion,
    CASE WHEN archived.price IS NULL THEN 'inserted'
         WHEN incoming.price < archived.price THEN 'updated'
         ELSE 'unchanged' END AS merge_action
FROM ${price_history_compact} AS archived
FULL JOIN incoming USING (website, category, brand, model, processor, ram, storage, scraping_date)
