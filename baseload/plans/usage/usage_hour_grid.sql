-- All 720 evaluated hours of each series.
WITH wanted_hours AS (
    SELECT *, unnest(range(DATE '2020-01-01', DATE '2020-01-31', INTERVAL 1 HOUR)) AS usage_hour
    FROM (SELECT DISTINCT account_id, region, usage_type FROM {{evaluated_lines}})
)
SELECT * FROM {{filled_hours}}
