SELECT
    listing_id, website, price, price_usd,
    CASE WHEN regexp_matches(price, '^[^0-9]*\pL\.') THEN 'abbreviation_point'
         WHEN regexp_matches(price, ',[0-9]{1,2}[^0-9.,]*\z') THEN 'decimal_comma'
         WHEN regexp_matches(price, '[0-9].*[\pL\p{Pd}\p{Sc}~/(+].*[0-9]', 's') THEN 'several_numbers'
         WHEN regexp_full_match(price, '[^0-9]*[1-9][0-9]{0,2}\.[0-9]{3}[^0-9]*') THEN 'thousands_point'
         WHEN currency = 'C' AND NOT regexp_matches(price, 'CAD|CA? ?[$$]') THEN 'not_canadian_dollars'
         WHEN currency = 'USD' AND NOT contains(price, 'US')
          AND regexp_matches(price, '(^|[^A-Za-z])([A-Z]{1,3} ?[$$]|[A-Z]{2}D(\z|[^A-Za-z]))') THEN 'not_us_dollars'
         WHEN currency = 'USD' AND NOT regexp_matches(price, 'USD|[$$]') THEN 'not_us_dollars' END AS warning
FROM raw_listings JOIN ${price_to_usd} USING (listing_id)
WHERE price_usd IS NOT NULL AND warning IS NOT NULL
