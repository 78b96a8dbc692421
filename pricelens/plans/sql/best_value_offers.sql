WITH sized AS (
    SELECT
        offer_id, category, scraping_date, website, brand, model,
        try_cast(split_part(ram, ' ', 1) AS INTEGER) AS ram_gb,
        try_cast(split_part(storage, ' ', 1) AS INTEGER) AS storage_gb,
        price::DOUBLE AS price
    FROM price_history
    WHERE price > 0 AND regexp_full_match(ram, '[0-9]{1,9} gb') AND regexp_full_match(storage, '[0-9]{1,9} gb')
)
SELECT *
FROM sized
WHERE NOT EXISTS (
    SELECT 1 FROM sized AS rival
    WHERE rival.category = sized.category AND rival.scraping_date = sized.scraping_date
      AND rival.price <= sized.price AND rival.ram_gb >= sized.ram_gb AND rival.storage_gb >= sized.storage_gb
      AND (rival.price < sized.price OR rival.ram_gb > sized.ram_gb OR rival.storage_gb > sized.storage_gb)
)
