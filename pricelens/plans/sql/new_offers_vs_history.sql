SELECT
    listing_id, offer.website, offer.category, real_date AS scraping_date, offer.price::DOUBLE AS price,
    archived.scraping_date AS previous_date, archived.price::DOUBLE AS previous_price,
    CASE sign(offer.price - archived.price)
        WHEN -1 THEN 'down' WHEN 1 THEN 'up' WHEN 0 THEN 'same' ELSE 'unknown' END AS movement
FROM ${cleaned_offers} AS offer
LEFT JOIN price_history AS archived
    ON archived.website = offer.website AND archived.category = offer.category
    AND archived.brand = offer.brand AND archived.model = offer.model AND archived.processor = offer.processor
    AND archived.ram = offer.ram AND archived.storage = offer.storage AND archived.scraping_date < real_date
WHERE real_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY archived.scraping_date DESC, archived.price) = 1
