-- The distinct lines that arrived within 72 hours, per series and hour.
SELECT account_id, region, usage_type, usage_hour,
       sum(amount)::DECIMAL(28, 4) AS units,
       count(*) AS line_count
FROM (SELECT DISTINCT * FROM {{ondemand_lines}})
WHERE delivered_at <= started_at + INTERVAL 72 HOUR
GROUP BY ALL
