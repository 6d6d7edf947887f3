-- Hours shared in proportion to demand, and the cost in proportion to what was covered.
WITH hours AS (
    SELECT *, sum(demand) OVER (
        PARTITION BY payer_id, region, usage_type, ratecode, usage_hour
    ) AS pool_demand
    FROM {{pooled_demands}}
), shares AS (
    SELECT payer_id, region, usage_type, ratecode, account_id, held,
           sum(demand)::DECIMAL(28, 4) AS demand_units,
           sum(if(pool_demand <= held, demand, demand::DOUBLE * held / pool_demand))
               AS covered_units
    FROM hours
    GROUP BY ALL
)
SELECT s.* EXCLUDE (held),
       held * 720 * reservedinstancecost / (leaseterm * 8760) * covered_units
           / sum(covered_units) OVER (PARTITION BY payer_id, s.region, usage_type, ratecode)
           AS charge
FROM shares s JOIN {{offers_create}} USING (ratecode)
