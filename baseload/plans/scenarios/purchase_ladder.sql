-- Weekly targets, and holdings that close half the gap to them step by step.
WITH RECURSIVE mondays AS (
    SELECT account_id, region, usage_type, ratecode, breakevenpercentage,
           DATE '2020-01-06' + unnest(range(0, 63, 7))::INTEGER AS round_date
    FROM {{recommended_blocks}}
    WHERE breakevenpercentage IS NOT NULL
), wanted_hours AS (
    SELECT *, unnest(range(round_date - 7, round_date, INTERVAL 1 HOUR)) AS usage_hour FROM mondays
), curve AS (
    SELECT *, count(*) OVER (
        PARTITION BY account_id, region, usage_type, ratecode, round_date ORDER BY units DESC
    ) >= breakevenpercentage * 168 AND units > 0 AS pays
    FROM {{filled_hours}}
), targets AS MATERIALIZED (
    SELECT account_id, region, usage_type, ratecode, round_date,
           max(if(pays, floor(units)::BIGINT // 100, 0)) AS target_blocks
    FROM curve
    GROUP BY ALL
), ladder AS (
    SELECT *, (target_blocks + 1) // 2 AS bought_blocks, (target_blocks + 1) // 2 AS held_blocks
    FROM targets
    WHERE round_date = '2020-01-06'
    UNION ALL
    SELECT t.*, (greatest(t.target_blocks - held_blocks, 0) + 1) // 2 AS bought,
           held_blocks + bought
    FROM ladder l
    JOIN targets t
      ON (t.account_id, t.region, t.usage_type, t.ratecode, t.round_date)
         IS NOT DISTINCT FROM (l.account_id, l.region, l.usage_type, l.ratecode, l.round_date + 7)
)
SELECT * FROM ladder
