WITH days AS (
    SELECT website, category, real_date, field_name, count(*) AS n_rows, count(*) - count(content) AS n_missing
    FROM ${marked_listings}
    UNPIVOT INCLUDE NULLS (content FOR field_name IN (brand, model, processor, ram, storage, price))
    WHERE real_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, sum(n_rows) OVER week_before AS prior_rows, sum(n_missing) OVER week_before AS prior_missing
    FROM days
    WINDOW week_before AS (
        PARTITION BY website, category, field_name ORDER BY real_date
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT
    website, category, real_date AS scraping_date, field_name, n_rows, n_missing,
    prior_missing / prior_rows AS prior_share,
    coalesce(2 * n_missing * prior_rows > n_rows * (2 * prior_missing + prior_rows), false) AS is_alert
FROM compared
