-- The evaluated usage per series and resource.
SELECT account_id, region, usage_type, resource_id,
       sum(amount)::DECIMAL(28, 4) AS units,
       min(started_at) AS first_at,
       max(started_at) AS last_at
FROM {{evaluated_lines}}
GROUP BY ALL
