-- The raw listings with missing markers as null, and their date where it is a real one.
SELECT
    listing_id,
    CASE WHEN COLUMNS(['brand', 'model', 'processor', 'ram', 'storage', 'price']) NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN COLUMNS(['brand', 'model', 'processor', 'ram', 'storage', 'price']) END,
    website, category, scraping_date, promotion,
    CASE WHEN regexp_full_match(scraping_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND scraping_date >= '0001'
         THEN try_cast(scraping_date AS DATE) END AS real_date
FROM raw_listings
