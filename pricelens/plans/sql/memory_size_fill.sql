WITH texts AS (
    SELECT
        listing_id, website, category, field_name,
        trim(regexp_replace(size, 'Up to|[\t\n\v\f\r\x{85}\pZ]?GB', '', 'g'), ${white_space}) AS bare
    FROM raw_listings UNPIVOT INCLUDE NULLS (size FOR field_name IN (ram, storage))
), split AS (
    SELECT *, regexp_extract(bare, '(?s)^([+-]?[0.]*(?:[0-9]\.?){0,15})([0-9.]*)(.*)', ['exact', 'excess', 'rest']) AS parts
    FROM texts
), shortened AS (
    SELECT * REPLACE (parts.exact || translate(parts.excess, '123456789', '000000000') || parts.rest AS bare) FROM split
), numbers AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND abs(try_cast(bare AS DOUBLE)) < 1e9 THEN try_cast(bare AS DOUBLE) END AS gb
    FROM shortened
), modes AS (
    SELECT website, category, field_name, gb AS usual_gb
    FROM numbers
    WHERE gb IS NOT NULL
    GROUP BY website, category, field_name, gb
    QUALIFY row_number() OVER (PARTITION BY website, category, field_name ORDER BY count(*) DESC, gb) = 1
), filled AS (
    SELECT listing_id, field_name, trunc(coalesce(gb, usual_gb))::BIGINT || ' GB' AS size, gb IS NULL AS is_filled
    FROM numbers LEFT JOIN modes USING (website, category, field_name)
)
SELECT listing_id, r.size AS ram, s.size AS storage, r.is_filled AS ram_filled, s.is_filled AS storage_filled
FROM filled AS r JOIN filled AS s USING (listing_id)
WHERE r.field_name = 'ram' AND s.field_name = 'storage'
