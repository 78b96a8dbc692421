SELECT
    category, brand, website, count(*) AS n_offers, count(DISTINCT product) AS n_products,
    avg(price) AS mean_price, min(price)::DOUBLE AS min_price, max(price)::DOUBLE AS max_price,
    count(*) FILTER (promotion = 'discount') / count(*) AS discount_share
FROM (SELECT *, [category, brand, model, processor, ram, storage] AS product FROM price_history)
GROUP BY CUBE (category, brand, website)
HAVING count(*) > 0
