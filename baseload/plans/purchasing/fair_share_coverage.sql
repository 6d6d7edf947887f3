-- A demand is met if the pool could give every account as much, or all that it wants.
WITH judged AS (
    SELECT *,
           sum(demand) OVER (pool_hour ORDER BY demand)
               + demand * (count(*) OVER pool_hour - count(*) OVER (pool_hour ORDER BY demand))
               <= held AS is_met
    FROM {{pooled_demands}}
    WINDOW pool_hour AS (PARTITION BY payer_id, region, usage_type, ratecode, usage_hour)
), shared AS (
    SELECT *,
           (held - sum(if(is_met, demand, 0)) OVER pool_hour)
               / count(*) FILTER (NOT is_met) OVER pool_hour AS equal_share
    FROM judged
    WINDOW pool_hour AS (PARTITION BY payer_id, region, usage_type, ratecode, usage_hour)
)
SELECT payer_id, region, usage_type, ratecode, account_id,
       sum(demand)::DECIMAL(28, 4) AS demand_units,
       sum(if(is_met, demand, equal_share)) AS covered_units,
       count(*) FILTER (NOT is_met) AS short_hours
FROM shared
GROUP BY ALL
