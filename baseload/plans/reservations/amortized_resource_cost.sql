-- Each hour's reservation costs go to the resources by their claims, and the rest to nobody.
WITH costs AS MATERIALIZED (
    SELECT account_id, region, usage_type, usage_hour, sum(units) AS held, sum(cost) AS cost
    FROM {{active_hours}}
    GROUP BY ALL
), resource_hours AS MATERIALIZED (
    SELECT account_id, region, usage_type, usage_hour, resource_id,
           greatest(sum(if(pricing_term = 'Reserved', amount, 0)), 0) AS claim,
           sum(if(pricing_term = 'OnDemand', coalesce(billed, 0), 0)) AS billed
    FROM (SELECT DISTINCT * FROM {{demand_lines}})
    JOIN (SELECT DISTINCT line_id, line_item_unblended_cost AS billed FROM billing_lines)
        USING (line_id)
    WHERE started_at >= '2020-01-01' AND started_at < '2020-03-01'
    GROUP BY ALL
), hours AS MATERIALIZED (
    SELECT costs.*, coalesce(sum(claim), 0) AS claims
    FROM costs LEFT JOIN resource_hours USING (account_id, region, usage_type, usage_hour)
    GROUP BY ALL
)
SELECT account_id, region, usage_type, usage_hour::DATE AS usage_date, 'usage' AS kind, resource_id,
       sum(billed)::DECIMAL(28, 8) AS ondemand_cost,
       coalesce(sum(cost * claim::DOUBLE / greatest(held, claims)::DOUBLE), 0) AS reservation_cost
FROM resource_hours LEFT JOIN hours USING (account_id, region, usage_type, usage_hour)
GROUP BY ALL
UNION ALL
SELECT account_id, region, usage_type, usage_hour::DATE, 'unused', NULL, 0,
       sum(cost * (held - claims)::DOUBLE / held)
FROM hours
WHERE held > claims
GROUP BY ALL
