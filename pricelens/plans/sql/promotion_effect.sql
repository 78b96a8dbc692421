WITH products AS (
    SELECT
        category, website, count(*) AS n, count(*) FILTER (promotion = 'discount') AS n_discounted,
        avg(price) FILTER (promotion = 'discount') / avg(price) FILTER (promotion != 'discount') AS ratio
    FROM price_history
    WHERE price > 0
    GROUP BY website, category, brand, model, processor, ram, storage
)
SELECT
    category, website, sum(n)::BIGINT AS n_offers, sum(n_discounted) / sum(n) AS discount_share,
    count(ratio) AS n_paired, median(ratio) AS median_ratio
FROM products
GROUP BY category, website
