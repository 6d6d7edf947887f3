-- The idle hours of a spell all follow the same number of busy hours.
WITH hours AS (
    SELECT g.account_id, g.region, g.usage_type, usage_hour,
           greatest(units, 0) AS used, blocks * 100 - used AS idle,
           count(*) FILTER (idle <= 0) OVER (
               PARTITION BY g.account_id, g.region, g.usage_type ORDER BY usage_hour
           ) AS busy_hours_before
    FROM {{best_offer_plan}} p
    JOIN {{usage_hour_grid}} g
      ON (g.account_id, g.region, g.usage_type)
         IS NOT DISTINCT FROM (p.account_id, p.region, p.usage_type)
)
SELECT account_id, region, usage_type,
       min(usage_hour) AS spell_start,
       count(*) AS spell_hours,
       sum(idle)::DECIMAL(28, 4) AS idle_units,
       min(used) AS min_units
FROM hours
WHERE idle > 0
GROUP BY account_id, region, usage_type, busy_hours_before
