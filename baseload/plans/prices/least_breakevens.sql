-- The best break-even for each sku, term and purchase option.
SELECT sku, leaseterm, coalesce(purchaseoption, '') AS purchaseoption,
       min(breakevenpercentage) AS breakeven
FROM {{offers_create}}
GROUP BY ALL
