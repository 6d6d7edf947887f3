-- The offers of the price list against those of the newest files.
WITH loaded AS {{least_breakevens}},
published AS (WITH price_list AS MATERIALIZED {{newest_rates}} SELECT * FROM {{least_breakevens}})
SELECT coalesce(o.sku, n.sku) AS sku,
       coalesce(o.leaseterm, n.leaseterm) AS leaseterm,
       coalesce(o.purchaseoption, n.purchaseoption) AS purchaseoption,
       CASE WHEN o.sku IS NULL THEN 'added'
            WHEN n.sku IS NULL THEN 'removed'
            WHEN (o.breakeven IS NULL) <> (n.breakeven IS NULL)
              OR abs(o.breakeven - n.breakeven) > 1e-9 THEN 'repriced' END AS change_kind,
       o.breakeven AS old_breakeven,
       n.breakeven AS new_breakeven
FROM loaded o
FULL JOIN published n
  ON o.sku = n.sku
 AND o.leaseterm IS NOT DISTINCT FROM n.leaseterm
 AND o.purchaseoption = n.purchaseoption
WHERE change_kind IS NOT NULL
