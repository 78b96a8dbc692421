SELECT
    category, website, scraping_date, count(*) AS n, avg(price) AS mean_price,
    avg(price) - 1.96 * stddev_samp(price) / sqrt(count(*)) AS ci_low,
    avg(price) + 1.96 * stddev_samp(price) / sqrt(count(*)) AS ci_high
FROM price_history
GROUP BY category, website, scraping_date
