-- Every fault of every rate.
WITH rates AS {{numeric_rates}},
reserved AS (SELECT * FROM rates WHERE termtype = 'Reserved')
SELECT ratecode, 'term_type' AS fault, sku FROM rates WHERE termtype NOT IN ('OnDemand', 'Reserved')
UNION
SELECT ratecode, 'price', sku FROM rates WHERE unit_price IS NULL OR unit_price < 0
UNION
SELECT ratecode, 'prefix', sku
FROM rates r JOIN {{usage_type_regions}} u ON u.usagetype IS NOT DISTINCT FROM r.usagetype
WHERE u.region IS NULL
UNION
SELECT ratecode, 'repeated', sku FROM rates GROUP BY ratecode, sku HAVING count(*) > 1
UNION
SELECT ratecode, 'lease', sku
FROM reserved WHERE NOT regexp_full_match(coalesce(leasecontractlength, ''), '[1-9]yr')
UNION
SELECT ratecode, 'no_ondemand', sku
FROM reserved WHERE sku NOT IN (SELECT sku FROM {{ondemand_prices}} WHERE price > 0)
UNION
SELECT ratecode, 'no_upfront', sku
FROM reserved
QUALIFY 0 = count(*) FILTER (pricedescription = 'Upfront Fee') OVER (
    PARTITION BY sku, usagetype, leasecontractlength, purchaseoption, location, servicename
)
