WITH marked AS (
    SELECT listing_id, real_date, amount, token
    FROM ${price_amounts}
    LEFT JOIN (SELECT DISTINCT token, priority FROM fx_rates) ON contains(price, token)
    WHERE amount IS NOT NULL AND real_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY priority, token) = 1
), rated AS (
    SELECT listing_id, marked.token, valid_from, amount, if(marked.token IS NULL, 1.0, rate) AS rate
    FROM marked
    LEFT JOIN fx_rates ON fx_rates.token = marked.token AND valid_from <= real_date AND rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY valid_from DESC) = 1
)
SELECT
    listing_id, coalesce(token, 'USD') AS token, valid_from AS rate_date, rate::DOUBLE AS rate,
    round(amount * rated.rate, 2)::DOUBLE AS price_usd
FROM rated
