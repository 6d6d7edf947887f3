-- Every split with the share of the variance that it leaves; rounding lets equal shares tie.
WITH splits AS (
    SELECT account_id, region, usage_type, split,
           avg(mean) FILTER (day_no < split) AS mean_before,
           avg(mean) FILTER (day_no >= split) AS mean_after,
           (split * var_pop(mean) FILTER (day_no < split)
               + (60 - split) * var_pop(mean) FILTER (day_no >= split))
               / (60 * var_pop(mean)) AS unexplained
    FROM (SELECT *, unnest(generate_series(7, 53))::INTEGER AS split FROM {{observed_days}})
    GROUP BY account_id, region, usage_type, split
    HAVING min(total) < max(total)
)
SELECT account_id, region, usage_type, DATE '2020-01-01' + split AS shift_date,
       mean_before, mean_after, 1 - unexplained AS explained
FROM splits
QUALIFY 1 = row_number() OVER (
    PARTITION BY account_id, region, usage_type ORDER BY round(unexplained, 12), split
)
