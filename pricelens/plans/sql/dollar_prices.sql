-- Each listing's currency and exact price in US dollars at the fixed rates.
WITH rates(priority, currency, token, rate) AS (
    VALUES (1, 'EUR', 'EUR', 1.04), (2, 'GBP', 'GBP', 1.24), (3, 'AU', 'AU', 0.63),
           (4, 'C', 'C', 0.74), (5, '₹', '₹', 0.01), (6, 'USD', '', 1.00)
)
SELECT listing_id, currency, round(amount * rate, 2) AS price_usd
FROM ${price_amounts}
LEFT JOIN rates ON contains(price, token) AND amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY priority) = 1
