-- The prefixes of usage types without a region.
SELECT prefix, count(DISTINCT sku) AS sku_count, max(location) AS location
FROM price_list r JOIN {{usage_type_regions}} u ON u.usagetype IS NOT DISTINCT FROM r.usagetype
WHERE u.region IS NULL
GROUP BY prefix
