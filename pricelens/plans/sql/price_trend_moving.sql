SELECT DISTINCT ON (category, website, scraping_date)
    category, website, scraping_date,
    count(*) OVER this_week AS n_week,
    avg(price) OVER this_week AS mean_week,
    avg(price) OVER prior_week AS mean_prior_week,
    mean_week / nullif(mean_prior_week, 0) AS week_ratio
FROM price_history
WINDOW
    this_week AS (
        PARTITION BY category, website ORDER BY scraping_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
    ),
    prior_week AS (
        PARTITION BY category, website ORDER BY scraping_date
        RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
    )
