-- The evaluated lines as they were billed.
SELECT line_id,
       line_item_usage_account_id AS account_id,
       product_region AS region,
       product_usagetype AS usage_type,
       product_sku AS sku,
       line_item_resource_id AS resource_id,
       line_item_usage_start_date AS started_at,
       line_item_usage_amount AS amount
FROM billing_lines SEMI JOIN {{evaluated_lines}} USING (line_id)
