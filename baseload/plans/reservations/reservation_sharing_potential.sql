-- In each hour, what some accounts of a pool leave idle against what the others pay on demand.
WITH balances AS (
    SELECT account_id, region, usage_type, usage_hour,
           sum(held) - greatest(sum(amount), 0) AS surplus
    FROM (
        SELECT account_id, region, usage_type, usage_hour, held, 0 AS amount FROM {{held_hours}}
        UNION ALL
        SELECT account_id, region, usage_type, usage_hour, 0, amount FROM {{demand_lines}}
    )
    WHERE usage_hour >= '2020-01-01' AND usage_hour < '2020-03-01'
    GROUP BY ALL
), pool_hours AS (
    SELECT payer_id, region, usage_type, usage_hour,
           sum(greatest(surplus, 0)) AS idle, sum(greatest(-surplus, 0)) AS uncovered
    FROM (SELECT *, coalesce(payer_account_id, account_id) AS payer_id
          FROM balances LEFT JOIN accounts USING (account_id))
    GROUP BY ALL
)
SELECT payer_id, region, usage_type,
       sum(idle)::DECIMAL(28, 4) AS idle_units,
       sum(uncovered)::DECIMAL(28, 4) AS uncovered_units,
       sum(least(idle, uncovered))::DECIMAL(28, 4) AS shareable_units
FROM pool_hours
GROUP BY ALL
HAVING idle_units > 0
