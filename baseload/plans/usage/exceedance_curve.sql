-- The hours at, from and up to each level of a series.
SELECT account_id, region, usage_type, units AS level,
       count(*) AS hours_at,
       (sum(count(*)) OVER (series ORDER BY units DESC))::BIGINT AS hours_reached,
       (sum(count(*)) OVER (series ORDER BY units))::BIGINT AS hours_not_above
FROM {{usage_hour_grid}}
GROUP BY account_id, region, usage_type, units
WINDOW series AS (PARTITION BY account_id, region, usage_type)
