WITH ranges AS (
    SELECT category, min(price) AS low, max(price) AS high FROM price_history GROUP BY category
), shelves AS (
    SELECT category, website, stddev_samp(price) * pow(count(*), -0.2) AS bandwidth
    FROM price_history
    GROUP BY category, website
    HAVING count(DISTINCT price) > 1
), grid AS (
    SELECT *, (low * (199 - point_no) + high * point_no) / 199 AS grid_price
    FROM (SELECT *, unnest(range(200)) AS point_no FROM shelves JOIN ranges USING (category))
)
SELECT
    category, website, point_no::INTEGER AS point_no, grid_price,
    sum(exp(-pow((grid_price - price) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi())) * (high - low) / 30) AS height
FROM grid JOIN price_history USING (category, website)
GROUP BY ALL
