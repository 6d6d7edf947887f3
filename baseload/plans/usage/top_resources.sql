-- The ten largest resources of each series.
WITH resources AS (
    SELECT account_id, region, usage_type, resource_id,
           sum(amount)::DECIMAL(28, 4) AS units,
           count(DISTINCT usage_hour) AS billed_hours,
           sum(sum(amount)) OVER (PARTITION BY account_id, region, usage_type) AS series_units
    FROM {{evaluated_lines}}
    GROUP BY account_id, region, usage_type, resource_id
)
SELECT account_id, region, usage_type,
       (row_number() OVER largest_first)::INTEGER AS resource_rank,
       resource_id, units, billed_hours,
       if(series_units > 0, units::DOUBLE / series_units::DOUBLE, NULL) AS share
FROM resources
WHERE resource_id IS NOT NULL
WINDOW largest_first AS (
    PARTITION BY account_id, region, usage_type ORDER BY units DESC, resource_id
)
QUALIFY resource_rank <= 10
