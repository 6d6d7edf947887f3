-- The evaluated hours grouped by their place in the week.
SELECT account_id, region, usage_type,
       isodow(usage_hour)::INTEGER AS day_of_week,
       hour(usage_hour)::INTEGER AS hour_of_day,
       count(*)::INTEGER AS hour_count,
       min(units) AS min_units,
       sum(units)::DOUBLE / count(*) AS mean_units,
       max(units) AS max_units
FROM {{usage_hour_grid}}
GROUP BY ALL
