WITH parts AS (
    SELECT
        listing_id, model, spaces,
        lower(trim(brand, spaces)) AS prefix,
        trim(replace(split_part(model, ',', 1), '(2024) with Touch screen', ''), spaces) AS head
    FROM (SELECT *, ${white_space} AS spaces FROM ${marked_listings})
)
SELECT
    listing_id,
    CASE WHEN prefix IS NULL OR model IS NULL THEN model
         WHEN starts_with(lower(head), prefix) THEN trim(substr(head, length(prefix) + 1), spaces)
         ELSE head END AS model
FROM parts
