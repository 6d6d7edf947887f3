-- The purchases when the newest price files take the place of the price list.
WITH price_list AS MATERIALIZED {{newest_rates}}
SELECT account_id, region, usage_type, sku, ratecode, location, leaseterm, breakevenpercentage,
       level, blocks, blocks * 100 * upfrontfee AS upfront_total
FROM {{evaluated_purchases}}
