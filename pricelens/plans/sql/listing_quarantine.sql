SELECT listing_id, reason, raw_listings.* EXCLUDE (listing_id)
FROM raw_listings JOIN ${normalized_listings} USING (listing_id)
WHERE reason IS NOT NULL
