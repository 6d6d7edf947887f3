-- The purchase rule on the days that lie between half and twice the median of their week.
WITH days AS (
    SELECT account_id, region, usage_type, ratecode, blocks, breakevenpercentage,
           usage_hour::DATE AS usage_date, greatest(sum(units), 0) AS total, list(units) AS hours
    FROM {{purchase_hours}}
    GROUP BY ALL
), judged AS (
    SELECT *, median(total::DECIMAL(30, 5)) OVER week AS usual,
           total BETWEEN usual * 0.5 AND usual * 2 AS is_usual
    FROM days
    WINDOW week AS (
        PARTITION BY account_id, region, usage_type, ratecode
        ORDER BY usage_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
    )
), curve AS (
    SELECT *, is_usual AND units > 0 AND count(*) OVER (alike ORDER BY units DESC)
        >= breakevenpercentage * count(*) OVER alike AS pays
    FROM (SELECT * EXCLUDE (hours), unnest(hours) AS units FROM judged)
    WINDOW alike AS (PARTITION BY account_id, region, usage_type, ratecode, is_usual)
)
SELECT account_id, region, usage_type, ratecode, blocks,
       (count(DISTINCT usage_date) FILTER (NOT is_usual))::INTEGER AS outlier_days,
       max(if(pays, units, 0)) AS clean_level,
       floor(clean_level)::BIGINT // 100 AS clean_blocks
FROM curve
GROUP BY account_id, region, usage_type, ratecode, blocks
