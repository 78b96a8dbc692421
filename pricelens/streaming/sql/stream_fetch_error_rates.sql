SELECT
    website, to_timestamp((floor(epoch(fetched_at) / 900) - quarters_back) * 900) AS period_start,
    count(*) AS n_attempts,
    count(*) FILTER (status IS NULL OR status >= 400) AS n_failed,
    count(*) FILTER (status = 429) AS n_throttled,
    n_failed / n_attempts AS failure_rate
FROM (SELECT *, unnest(range(4)) AS quarters_back FROM (SELECT DISTINCT * FROM fetch_log))
GROUP BY website, period_start
