-- The underused hours of an alert all follow the same number of other hours.
WITH numbered AS (
    SELECT *, count(*) FILTER (demand >= held) OVER (
        PARTITION BY account_id, region, usage_type ORDER BY usage_hour
    ) AS sound_hours_before
    FROM {{held_hours}}
)
SELECT account_id, region, usage_type,
       min(usage_hour) AS alert_start,
       count(*) AS alert_hours,
       sum(held - demand)::DECIMAL(28, 4) AS idle_units
FROM numbered
WHERE demand < held
GROUP BY account_id, region, usage_type, sound_hours_before
HAVING count(*) >= 6
