-- The purchase rule on five windows that end together.
WITH window_lines AS (
    SELECT *, scope * 24 AS window_hours, 100 AS block_size
    FROM (SELECT *, unnest([1, 7, 14, 30, 60]) AS scope FROM {{ondemand_lines}})
    WHERE started_at >= DATE '2020-03-01' - scope AND started_at < '2020-03-01'
)
SELECT scope AS window_days, account_id, region, usage_type, ratecode, level, blocks,
       total_units::DOUBLE / window_hours AS average_units
FROM {{sized_purchases}}
