-- Offers that agree in everything a buyer chooses by.
SELECT sku, leaseterm, purchaseoption, offeringclass,
       count(*) AS offer_count,
       list(ratecode ORDER BY ratecode) AS ratecodes,
       min(breakevenpercentage) AS min_breakeven,
       max(breakevenpercentage) AS max_breakeven
FROM {{offers_create}}
GROUP BY ALL
HAVING count(*) > 1
