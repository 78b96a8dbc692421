WITH filled AS (
    SELECT website, category, 'ram' AS field_name, listing.ram AS spelling, sizes.ram AS size
    FROM raw_listings AS listing JOIN ${memory_size_fill} AS sizes USING (listing_id)
    WHERE ram_filled
    UNION ALL
    SELECT website, category, 'storage', listing.storage, sizes.storage
    FROM raw_listings AS listing JOIN ${memory_size_fill} AS sizes USING (listing_id)
    WHERE storage_filled
), parsed AS (
    SELECT
        *,
        regexp_extract(
            lower(regexp_replace(spelling, '[\t\n\v\f\r\x{85}\pZ]', ' ', 'g')),
            '^(?:up to)? *([0-9]{1,6}(?:\.[0-9]+)?) *(?:([mgt])[bo](?: [^,]*)?)?\z',
            ['number', 'unit']
        ) AS parts
    FROM filled
)
SELECT
    website, category, field_name, spelling,
    try_cast(parts.number AS DOUBLE) * CASE parts.unit WHEN 't' THEN 1024 WHEN 'm' THEN 1 / 1024 ELSE 1 END AS stated_gb,
    split_part(size, ' ', 1)::INTEGER AS filled_gb,
    count(*) AS n_listings
FROM parsed
WHERE filled_gb IS NOT NULL AND stated_gb IS DISTINCT FROM filled_gb
    AND regexp_matches(spelling, '[0-9]') AND NOT regexp_full_match(spelling, '-?1\.#(IND|QNAN)')
GROUP BY ALL
