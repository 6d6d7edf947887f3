-- A line through each long life of the archive, and one hazard for all, carried over 24 quarters.
WITH archived AS (
    WITH billing_lines AS (SELECT DISTINCT *, NULL AS delivered_at FROM billing_history)
    SELECT * FROM {{demand_lines}} WHERE started_at >= '2018-07-02' AND started_at < '2019-12-30'
), used_days AS MATERIALIZED (
    SELECT {'a': account_id, 'r': region, 'u': usage_type} AS series, started_at::DATE AS day,
           sum(amount) AS units
    FROM archived
    GROUP BY ALL
    HAVING units > 0
), lives AS MATERIALIZED (
    SELECT series, min(day) AS first_day, max(day) AS last_day
    FROM used_days
    GROUP BY ALL
    HAVING last_day - first_day + 1 >= 182
), life_days AS MATERIALIZED (
    SELECT l.*, first_day + age::INT AS day, coalesce(units, 0) AS units
    FROM (SELECT *, unnest(range(last_day - first_day + 1)) AS age FROM lives) l
    LEFT JOIN used_days u ON u.series IS NOT DISTINCT FROM l.series AND u.day = first_day + age::INT
), fits AS (
    SELECT series, if(min(units) = max(units), 0, regr_slope(units, age)) AS slope,
           slope / greatest(avg(units), regr_intercept(units, age) + slope * max(age)) AS fitted
    FROM life_days
    GROUP BY series
), pooled AS (
    SELECT coalesce(count_if(day = last_day) / nullif(count(*), 0), 0) AS hazard
    FROM life_days
    WHERE day < '2019-12-02' AND age >= 181
)
SELECT account_id, region, usage_type, quarter::INT AS quarter,
       TIMESTAMP '2020-01-31' + to_hours(quarter * 2190) AS quarter_start,
       coalesce(fitted, 0) AS growth, hazard,
       greatest(1 + growth * (quarter + 0.5) * 91.25, 0) AS growth_factor,
       pow(1 - hazard, (quarter + 0.5) * 91.25) AS survival
FROM (
    SELECT DISTINCT account_id, region, usage_type
    FROM {{demand_lines}}
    WHERE started_at >= '2020-01-01' AND started_at < '2020-01-31'
)
LEFT JOIN fits ON series IS NOT DISTINCT FROM {'a': account_id, 'r': region, 'u': usage_type},
pooled, range(24) quarters(quarter)
