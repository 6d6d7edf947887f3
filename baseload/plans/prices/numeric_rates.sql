-- The price list with its price and tier bounds read as finite numbers, or null.
WITH numbers AS (
    SELECT DISTINCT text, try_cast(trim(text, ' ') AS DOUBLE) AS number
    FROM (SELECT unnest([priceperunit, startingrange, endingrange]) AS text FROM price_list)
    WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
      AND isfinite(number)
)
SELECT r.*, price.number AS unit_price, low.number AS range_start, high.number AS range_end
FROM price_list r
LEFT JOIN numbers price ON price.text = r.priceperunit
LEFT JOIN numbers low ON low.text = r.startingrange
LEFT JOIN numbers high ON high.text = r.endingrange
