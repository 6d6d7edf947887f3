-- Billed regions against those that the usage types imply.
SELECT product_usagetype AS usage_type, product_region AS billed_region,
       regioncode AS derived_region,
       CASE WHEN regioncode IS NULL THEN 'unknown_prefix'
            WHEN coalesce(product_region, '') = '' THEN 'no_billed_region'
            WHEN product_region <> regioncode THEN 'differs' END AS problem,
       count(*) AS line_count,
       count(DISTINCT line_item_usage_account_id) AS account_count,
       sum(coalesce(line_item_unblended_cost, 0))::DECIMAL(28, 8) AS cost
FROM billing_lines
LEFT JOIN region_prefixes ON abbr = regexp_extract(product_usagetype, '^([A-Za-z]{2,3}[0-9]*)-', 1)
WHERE product_usagetype IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL
