-- Each hour against the median of its peers.
WITH compared AS (
    SELECT account_id, region, usage_type, usage_hour, greatest(units, 0) AS used,
           median(used::DECIMAL(30, 5)) OVER (
               PARTITION BY account_id, region, usage_type, hour(usage_hour), isodow(usage_hour) > 5
               ORDER BY usage_hour
               RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY FOLLOWING
           ) AS usual
    FROM {{observed_hours}}
)
SELECT account_id, region, usage_type, usage_hour, used AS units, usual::DOUBLE AS usual_units,
       CASE WHEN used > usual * 2 THEN 'high' WHEN used * 2 < usual THEN 'low' END AS direction
FROM compared
WHERE abs(used - usual) >= 100 AND direction IS NOT NULL
