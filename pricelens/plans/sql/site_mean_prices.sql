WITH means AS (
    SELECT
        category, website, (sum(price) * 100)::HUGEINT AS cents, count(*) AS n, avg(price) AS mean_price,
        avg(price) - 1.96 * stddev_samp(price) / sqrt(count(*)) AS ci_low,
        avg(price) + 1.96 * stddev_samp(price) / sqrt(count(*)) AS ci_high
    FROM price_history
    GROUP BY category, website
)
SELECT
    * EXCLUDE (cents),
    (
        SELECT count(*) + 1 FROM means AS other
        WHERE other.category = means.category AND other.cents * means.n < means.cents * other.n
    )::INTEGER AS price_rank
FROM means
