SELECT
    target_id, page_no::INTEGER AS page_no, website, category,
    replace(url, page_param || first_page, page_param || page_no) AS page_url
FROM (SELECT *, unnest(range(first_page, first_page::BIGINT + max_pages)) AS page_no FROM crawl_targets)
