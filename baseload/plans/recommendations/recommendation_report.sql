-- The purchases with prices per block and the usage behind them.
WITH purchases AS (
    SELECT * EXCLUDE (usage_hour, units), list(units ORDER BY usage_hour) AS usageperhour
    FROM {{purchase_hours}}
    GROUP BY ALL
)
SELECT p.account_id, p.region, p.usage_type, p.sku, ratecode, service, platform, location,
       ondemandhourlycost * 100 AS ondemand,
       upfrontfee * 100 AS upfrontfee,
       leaseterm, purchaseoption, offeringclass,
       adjustedpriceperunit * 100 AS adjustedpriceperunit,
       reservedinstancecost * 100 AS amortizedricost,
       ondemandcostforterm * 100 AS ondemandcostforterm,
       costsavings * 100 AS totalcostsavingsforterm,
       percentsavings, breakevenpercentage, s.total_units AS totalusage, blocks,
       s.average_units AS averageusageperhour, s.resource_ids AS resourceids, usageperhour,
       totalcostsavingsforterm * blocks AS recommendedsavingsforterm
FROM purchases p
JOIN {{usage_summary}} s
  ON (s.account_id, s.region, s.usage_type)
     IS NOT DISTINCT FROM (p.account_id, p.region, p.usage_type)
