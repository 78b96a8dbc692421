WITH dates AS (
    SELECT *, lag(scraping_date) OVER (PARTITION BY category, website ORDER BY scraping_date) AS previous_date
    FROM (SELECT DISTINCT category, website, scraping_date FROM price_history WHERE price > 0)
), steps AS (
    SELECT
        category, website, scraping_date, count(price) AS n_matched,
        coalesce(exp(avg(ln(price::DOUBLE / previous_price::DOUBLE))), 1) AS day_ratio
    FROM dates LEFT JOIN ${day_prices} USING (category, website, scraping_date, previous_date)
    GROUP BY category, website, scraping_date
)
SELECT *, 100 * product(day_ratio) OVER (PARTITION BY category, website ORDER BY scraping_date) AS price_index
FROM steps
