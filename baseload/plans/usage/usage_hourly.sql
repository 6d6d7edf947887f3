-- On-demand capacity per series and hour.
SELECT account_id, region, usage_type, usage_hour,
       sum(amount)::DECIMAL(28, 4) AS units,
       count(*) AS line_count,
       count(DISTINCT resource_id) AS resource_count
FROM {{ondemand_lines}}
GROUP BY ALL
