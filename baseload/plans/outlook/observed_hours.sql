-- All 1440 observed hours of each series that is billed in any of them.
WITH wanted_hours AS (
    SELECT *, unnest(range(DATE '2020-01-01', DATE '2020-03-01', INTERVAL 1 HOUR)) AS usage_hour
    FROM (
        SELECT DISTINCT account_id, region, usage_type
        FROM {{ondemand_lines}}
        WHERE started_at >= '2020-01-01' AND started_at < '2020-03-01'
    )
)
SELECT * FROM {{filled_hours}}
