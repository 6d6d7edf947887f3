-- The reserved rates of each offer on one row, beside the on-demand price of its sku.
SELECT max(ratecode) AS ratecode,
       sku, usagetype, leasecontractlength, purchaseoption, location, servicename,
       max(offertermcode) AS offertermcode,
       max(offeringclass) AS offeringclass,
       max(product_group) AS platform,
       price AS ondemandhourlycost,
       max(unit_price) FILTER (pricedescription = 'Upfront Fee') AS upfrontfee,
       max(unit_price) FILTER (pricedescription <> 'Upfront Fee') AS adjustedpriceperunit
FROM {{numeric_rates}} JOIN {{ondemand_prices}} USING (sku)
WHERE termtype = 'Reserved'
GROUP BY ALL
