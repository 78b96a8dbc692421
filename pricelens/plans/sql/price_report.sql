SELECT
    category, website, count(*) AS n, avg(price) AS mean_price, stddev_samp(price) AS std_price,
    min(price)::DOUBLE AS min_price,
    quantile_cont(price::DOUBLE, 0.25) AS p25,
    quantile_cont(price::DOUBLE, 0.5) AS p50,
    quantile_cont(price::DOUBLE, 0.75) AS p75,
    max(price)::DOUBLE AS max_price
FROM price_history
GROUP BY category, website
