WITH ranges AS (
    SELECT
        category,
        (min(price) * 100)::BIGINT - if(min(price) = max(price), 50, 0) AS low,
        (max(price) * 100)::BIGINT + if(min(price) = max(price), 50, 0) AS high
    FROM price_history
    GROUP BY category
), counts AS (
    SELECT category, website, least(30 * ((price * 100)::BIGINT - low) // (high - low), 29) AS bin_no, count(*) AS n
    FROM price_history JOIN ranges USING (category)
    GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(30)) AS bin_no FROM (SELECT DISTINCT category, website FROM price_history)
)
SELECT
    category, website, bin_no::INTEGER AS bin_no,
    (low + bin_no * (high - low) / 30) / 100 AS bin_low,
    (low + (bin_no + 1) * (high - low) / 30) / 100 AS bin_high,
    coalesce(n, 0) AS n
FROM bins JOIN ranges USING (category) LEFT JOIN counts USING (category, website, bin_no)
