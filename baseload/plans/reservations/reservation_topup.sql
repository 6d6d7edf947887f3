-- The purchase rule on the whole demand, less the reservations that last through February.
WITH window_lines AS (
    SELECT *, 0 AS scope, 720 AS window_hours, 100 AS block_size
    FROM {{demand_lines}}
    WHERE started_at >= '2020-01-01' AND started_at < '2020-01-31'
)
SELECT p.account_id, region, usage_type, ratecode, blocks AS target_blocks,
       sum(if(end_at >= '2020-03-01', units, 0))::BIGINT AS lasting_units,
       sum(if(end_at < '2020-03-01', units, 0))::BIGINT AS expiring_units,
       floor(greatest(level - lasting_units, 0))::BIGINT // 100 AS buy_blocks
FROM {{sized_purchases}} p
LEFT JOIN reservations r
  ON r.account_id = p.account_id AND product_region = region AND product_usagetype = usage_type
 AND units > 0 AND start_at <= '2020-01-31' AND end_at > '2020-01-31'
GROUP BY p.account_id, region, usage_type, ratecode, blocks, level
