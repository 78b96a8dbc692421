-- Each listing's price text with the amount in it, where that is readable, to sixteen decimals.
SELECT
    listing_id, price, real_date,
    CASE WHEN regexp_full_match(digits, '[0-9]+\.?[0-9]*|\.[0-9]+')
         THEN try_cast(digits AS DECIMAL(28, 16)) END AS amount
FROM (SELECT *, regexp_replace(price, '[^0-9.]', '', 'g') AS digits FROM ${marked_listings})
