-- Offers for the same product and term, ranked by cost.
SELECT ratecode, service, platform, "key" AS offer_key, region, reservedinstancecost,
       (rank() OVER (product ORDER BY reservedinstancecost))::INTEGER AS cost_rank,
       first_value(region) OVER (product ORDER BY reservedinstancecost, region) AS cheapest_region,
       reservedinstancecost / min(reservedinstancecost) OVER product AS cost_ratio
FROM {{offers_create}}
WHERE (region || service || platform || "key") IS NOT NULL AND reservedinstancecost > 0
WINDOW product AS (PARTITION BY service, platform, "key")
