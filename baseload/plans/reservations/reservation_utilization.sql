-- The hours summed per day on which anything is held.
SELECT account_id, region, usage_type, usage_hour::DATE AS usage_date,
       sum(held)::BIGINT AS held_units,
       sum(demand)::DECIMAL(28, 4) AS demand_units,
       sum(least(held, demand))::DECIMAL(28, 4) AS used_units,
       used_units / held_units AS utilization,
       used_units / nullif(demand_units, 0) AS coverage
FROM {{held_hours}}
GROUP BY account_id, region, usage_type, usage_date
HAVING held_units > 0
