SELECT
    target_id, count(*) AS n_lines, count(DISTINCT url) AS n_distinct,
    count(DISTINCT url) FILTER (url = '' OR url != trim(url, ${white_space})) AS n_unusable
FROM visited_urls
GROUP BY target_id
