WITH counts AS (
    SELECT
        website, category, count(*) AS n_input, count(reason) AS n_rejected,
        count(DISTINCT (brand, model, processor, ram, storage, scraping_date, price, promotion))
            FILTER (reason IS NULL) AS n_distinct,
        count(DISTINCT (brand, model, processor, ram, storage, scraping_date)) FILTER (reason IS NULL) AS n_kept
    FROM ${normalized_listings}
    GROUP BY website, category
)
SELECT
    website, category, n_input, n_rejected, n_input - n_rejected - n_distinct AS n_repeats,
    n_distinct - n_kept AS n_beaten, n_kept
FROM counts
