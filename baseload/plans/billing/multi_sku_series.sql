-- The skus of the evaluated series that have more than one.
SELECT account_id, region, usage_type, sku,
       sum(amount)::DECIMAL(28, 4) AS units,
       min(started_at) AS first_at,
       max(started_at) AS last_at,
       sku = max(sku) OVER series AS chosen
FROM {{evaluated_lines}}
WHERE sku IS NOT NULL
GROUP BY account_id, region, usage_type, sku
WINDOW series AS (PARTITION BY account_id, region, usage_type)
QUALIFY count(*) OVER series > 1
