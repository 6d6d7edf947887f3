-- The regression line of the daily means on the day number.
SELECT account_id, region, usage_type,
       avg(mean) AS mean_units,
       if(min(total) = max(total), 0, regr_slope(mean, day_no)) AS slope,
       if(min(total) = max(total), NULL, regr_r2(mean, day_no)) AS r_squared,
       greatest(regr_intercept(mean, day_no) + slope * 74.5, 0) AS projected_units
FROM {{observed_days}}
GROUP BY account_id, region, usage_type
