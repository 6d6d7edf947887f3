-- The purchase rule on every 30 days of the bill; each line lies in up to 30 such windows.
WITH window_lines AS (
    SELECT *, 720 AS window_hours, 100 AS block_size
    FROM (
        SELECT *, started_at::DATE + unnest(range(1, 31))::INTEGER AS scope FROM {{ondemand_lines}}
    )
    JOIN {{billed_days}} ON scope BETWEEN opens + 30 AND closes
)
SELECT scope AS end_date, account_id, region, usage_type, ratecode, level, blocks,
       if(lag(scope) OVER offer = scope - 1, blocks - lag(blocks) OVER offer, NULL) AS block_change
FROM {{sized_purchases}}
WINDOW offer AS (PARTITION BY account_id, region, usage_type, ratecode ORDER BY scope)
