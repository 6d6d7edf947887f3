-- The prefix and region of each priced usage type.
SELECT usagetype, prefix, regioncode AS region, sku_count
FROM (
    SELECT usagetype,
           coalesce(regexp_extract(usagetype, '^([A-Za-z]{2,3}[0-9]*)-', 1), '') AS prefix,
           count(DISTINCT sku) AS sku_count
    FROM price_list
    GROUP BY usagetype
)
LEFT JOIN region_prefixes ON abbr = prefix
