-- The on-demand capacity in the 30 evaluated days.
SELECT * FROM {{ondemand_lines}} WHERE started_at >= '2020-01-01' AND started_at < '2020-01-31'
