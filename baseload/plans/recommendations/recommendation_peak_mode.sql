-- The rule with hours counted at or below each level, over 720 hours and one more without usage.
WITH hours AS {{purchase_hours}},
padded AS (
    SELECT * FROM hours
    UNION ALL
    SELECT * REPLACE (0 AS units) FROM hours WHERE usage_hour = '2020-01-01'
), curve AS (
    SELECT *, count(*) OVER (
        PARTITION BY account_id, region, usage_type, ratecode ORDER BY units
    ) AS hours_not_above
    FROM padded
)
SELECT account_id, region, usage_type, ratecode, blocks,
       coalesce(
           max(units) FILTER (hours_not_above >= breakevenpercentage * 721), 0
       )::DECIMAL(28, 4) AS peak_level,
       floor(peak_level)::BIGINT // 100 AS peak_blocks,
       peak_blocks - blocks AS excess_blocks,
       sum(units)::DOUBLE / 721 AS average_units
FROM curve
GROUP BY account_id, region, usage_type, ratecode, blocks
