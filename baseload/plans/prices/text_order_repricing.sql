-- Where several rates compete for a price, keeping only the last by text makes it the greatest.
WITH by_value AS {{least_breakevens}},
last_by_text AS (
    SELECT *
    FROM price_list
    WHERE termtype = 'OnDemand'
      AND endingrange = 'Inf'
      AND NOT contains(coalesce(pricedescription, ''), '(free tier)')
    QUALIFY priceperunit IS NOT DISTINCT FROM max(priceperunit) OVER (PARTITION BY sku)
    UNION ALL
    SELECT *
    FROM price_list
    WHERE termtype = 'Reserved'
    QUALIFY priceperunit IS NOT DISTINCT FROM max(priceperunit) OVER (
        PARTITION BY sku, usagetype, leasecontractlength, purchaseoption, location, servicename,
                     pricedescription = 'Upfront Fee'
    )
),
by_text AS (WITH price_list AS (FROM last_by_text) SELECT * FROM {{least_breakevens}})
SELECT v.*, t.breakeven AS text_breakeven
FROM by_value v
JOIN by_text t
  ON (v.sku, v.leaseterm, v.purchaseoption)
     IS NOT DISTINCT FROM (t.sku, t.leaseterm, t.purchaseoption)
WHERE (v.breakeven IS NULL) <> (t.breakeven IS NULL) OR abs(v.breakeven - t.breakeven) > 1e-9
