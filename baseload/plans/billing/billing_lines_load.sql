-- Every delivered row under the first status that applies to it.
WITH checked AS (
    SELECT *,
           CASE WHEN row_number() OVER (PARTITION BY line_id) > 1 THEN 'repeat'
                WHEN line_item_usage_amount IS NULL THEN 'no_amount'
                WHEN product_servicecode IS DISTINCT FROM 'KeyValueDB' THEN 'accepted'
                WHEN coalesce(product_usagetype, '') = '' THEN 'no_usage_type'
                WHEN coalesce(product_sku, '') = '' THEN 'no_sku'
                WHEN coalesce(product_region, '') = '' THEN 'no_region'
                ELSE 'accepted' END AS status
    FROM billing_lines
)
SELECT line_item_usage_start_date::DATE AS usage_date, status,
       count(*) AS row_count,
       sum(coalesce(line_item_usage_amount, 0))::DECIMAL(28, 4) AS amount,
       sum(coalesce(line_item_unblended_cost, 0))::DECIMAL(28, 8) AS cost
FROM checked
GROUP BY ALL
