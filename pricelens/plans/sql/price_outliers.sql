WITH quartiles AS (
    SELECT
        category, brand, model,
        quantile_cont((price * 100)::DOUBLE, 0.25) AS low_cents,
        quantile_cont((price * 100)::DOUBLE, 0.75) AS high_cents
    FROM price_history
    WHERE model NOT IN ('', 'nan')
    GROUP BY ALL
)
SELECT
    offer_id, category, brand, model, website, price::DOUBLE AS price, low_cents / 100 AS p25, high_cents / 100 AS p75,
    if(offers.price * 100 < low_cents, 'low', 'high') AS side
FROM price_history AS offers JOIN quartiles USING (category, brand, model)
WHERE offers.price * 100 NOT BETWEEN 4 * low_cents - 3 * high_cents AND 4 * high_cents - 3 * low_cents
