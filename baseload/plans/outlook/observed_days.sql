-- The total and the hourly mean of each of the 60 observed days.
SELECT account_id, region, usage_type, usage_hour::DATE - DATE '2020-01-01' AS day_no,
       sum(units) AS total, sum(units)::DOUBLE / 24 AS mean
FROM {{observed_hours}}
GROUP BY ALL
