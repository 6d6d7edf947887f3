-- The evaluated series without an offer that can pay.
SELECT account_id, region, usage_type, sku,
       CASE WHEN sku IS NULL THEN 'no_sku'
            WHEN sku NOT IN (SELECT sku FROM price_list) THEN 'unknown_sku'
            WHEN count(ratecode) = 0 THEN 'no_offer'
            WHEN count(breakevenpercentage) = 0 THEN 'no_breakeven'
            ELSE 'never_pays' END AS reason,
       total_units
FROM {{evaluated_purchases}}
GROUP BY account_id, region, usage_type, sku, total_units
HAVING count(*) FILTER (breakevenpercentage <= 1) = 0
