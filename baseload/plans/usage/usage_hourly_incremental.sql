-- The hourly usage of all deliveries together.
SELECT account_id, region, usage_type, usage_hour,
       sum(amount)::DECIMAL(28, 4) AS units,
       count(*) AS line_count,
       min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at
FROM {{ondemand_lines}}
GROUP BY ALL
