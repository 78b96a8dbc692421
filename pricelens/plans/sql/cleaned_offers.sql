-- The cheapest accepted listing per product, website and day, with its exact price.
SELECT * EXCLUDE (reason)
FROM ${normalized_listings}
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY website, category, brand, model, processor, ram, storage, scraping_date ORDER BY price, listing_id
) = 1
