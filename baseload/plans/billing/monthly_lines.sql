-- The on-demand lines of all services with their month.
SELECT line_id,
       line_item_usage_account_id AS account_id,
       product_servicecode AS servicecode,
       product_sku AS sku,
       line_item_usage_start_date AS started_at,
       date_trunc('month', line_item_usage_start_date)::DATE AS usage_month,
       line_item_usage_amount AS amount,
       line_item_unblended_cost AS cost
FROM billing_lines
WHERE pricing_term = 'OnDemand'
