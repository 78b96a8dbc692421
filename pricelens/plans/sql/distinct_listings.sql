SELECT
    min(listing_id) AS listing_id,
    brand, model, processor, ram, storage, price, website, category, scraping_date, promotion,
    count(*) AS n_copies
FROM raw_listings
GROUP BY ALL
