WITH rejects AS (
    SELECT * FROM ${normalized_listings} WHERE reason IS NOT NULL
), offers AS (
    SELECT * FROM ${cleaned_offers}
), majorities AS (
    SELECT lost.listing_id, donor.brand, donor.processor
    FROM rejects AS lost JOIN offers AS donor USING (category, model)
    WHERE model NOT IN ('', 'nan') AND lost.price IS NOT NULL AND lost.ram IS NOT NULL AND lost.storage IS NOT NULL
        AND coalesce(lost.brand = donor.brand, true) AND coalesce(lost.processor = donor.processor, true)
    GROUP BY lost.listing_id, donor.brand, donor.processor
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY lost.listing_id)
), rivals AS (
    SELECT rejects.* EXCLUDE (brand, processor), majorities.brand, majorities.processor
    FROM rejects JOIN majorities USING (listing_id)
    UNION ALL BY NAME
    SELECT * FROM offers
), judged AS (
    SELECT
        listing_id, brand, processor, price::DOUBLE AS price,
        CASE WHEN row_number() OVER (same_offer ORDER BY rivals.price, listing_id) > 1 THEN 'beaten'
             WHEN bool_or(reason IS NULL) OVER same_offer THEN 'replaced'
             ELSE 'added' END AS outcome
    FROM rivals
    WINDOW same_offer AS (PARTITION BY website, category, brand, model, processor, ram, storage, scraping_date)
)
SELECT listing_id, reason, judged.brand, judged.processor, judged.price, coalesce(outcome, 'rejected') AS outcome
FROM rejects LEFT JOIN judged USING (listing_id)
