WITH weeks AS (
    SELECT
        category, website, date_trunc('week', scraping_date)::DATE AS week_start,
        list(DISTINCT [brand, model, processor, ram, storage]) AS products
    FROM price_history
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        coalesce(flatten(list(products) OVER (by_week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS earlier,
        if(lag(week_start) OVER by_week = week_start - 7, lag(products) OVER by_week, []) AS last_week
    FROM weeks
    WINDOW by_week AS (PARTITION BY category, website ORDER BY week_start)
)
SELECT
    category, website, week_start, len(products) AS n_products,
    len([p FOR p IN products IF NOT list_contains(earlier, p)]) AS n_new,
    len([p FOR p IN products IF list_contains(earlier, p) AND NOT list_contains(last_week, p)]) AS n_returned,
    len([p FOR p IN last_week IF NOT list_contains(products, p)]) AS n_gone
FROM compared
