-- Word boundaries are ASCII-only here, so this differs from the job next to accented letters.
WITH steps AS (
    SELECT
        listing_id, spaces,
        regexp_replace(
            regexp_replace(processor, '\(.*?\)', '', 'g'),
            '\b(up to|GHz|Turbo Frequency|Base Frequency|Cache|Threads|Cores|TOPs|AI)\b', '', 'gi'
        ) AS plain,
        string_split(trim(trim(replace(trim(plain, '.'), ':', ''), '"'), spaces), ',') AS pieces,
        if(length(pieces[2]) >= length(pieces[1]), pieces[2], pieces[1]) AS piece,
        regexp_replace(piece, '\b(Mobile Processor|Processor|CPU)\b', '', 'gi') AS bare,
        trim(regexp_replace(bare, '[\t\n\v\f\r\x{85}\pZ]+', ' ', 'g'), spaces) AS tidy
    FROM (SELECT *, ${white_space} AS spaces FROM ${marked_listings})
)
SELECT listing_id, trim(regexp_replace(tidy, '^[0-9]+.[0-9]+', ''), spaces) AS processor FROM steps
