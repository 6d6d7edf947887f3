-- The read and write capacity on the bill, on demand or reserved.
SELECT line_id, delivered_at, pricing_term,
       line_item_usage_account_id AS account_id,
       product_region AS region,
       product_usagetype AS usage_type,
       product_sku AS sku,
       line_item_resource_id AS resource_id,
       line_item_usage_start_date AS started_at,
       date_trunc('hour', line_item_usage_start_date) AS usage_hour,
       coalesce(line_item_usage_amount, 0) AS amount
FROM billing_lines
WHERE pricing_term IN ('OnDemand', 'Reserved')
  AND product_servicecode = 'KeyValueDB'
  AND regexp_matches(product_usagetype, '(^|[^A-Za-z0-9_])(Read|Write)CapacityUnit-Hrs')
