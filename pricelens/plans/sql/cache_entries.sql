-- Every time that a URL entered a target's cache; the run is null for the starting lines.
SELECT target_id, url, NULL::BIGINT AS run_id FROM visited_urls
UNION
SELECT target_id, url, run_id FROM product_pages WHERE status = 200
