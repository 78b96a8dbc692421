-- Every raw listing in its cleaned form, with the reason if cleaning rejects it.
SELECT
    listing_id, lower(listing.brand) AS brand, coalesce(lower(models.model), 'nan') AS model,
    lower(processors.processor) AS processor, lower(sizes.ram) AS ram, lower(sizes.storage) AS storage,
    price_usd AS price, lower(website) AS website, lower(category) AS category,
    lower(scraping_date) AS scraping_date, lower(promotion) AS promotion, real_date,
    CASE WHEN listing.brand IS NULL THEN 'no_brand'
         WHEN listing.price IS NULL THEN 'no_price'
         WHEN price_usd IS NULL THEN 'bad_price'
         WHEN listing.processor IS NULL THEN 'no_processor'
         WHEN sizes.ram IS NULL OR sizes.storage IS NULL THEN 'no_size' END AS reason
FROM ${marked_listings} AS listing
JOIN ${model_clean} AS models USING (listing_id)
JOIN ${processor_clean} AS processors USING (listing_id)
JOIN ${memory_size_fill} AS sizes USING (listing_id)
JOIN ${dollar_prices} AS prices USING (listing_id)
