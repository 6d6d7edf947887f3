-- The level and blocks of each series and offer.
SELECT account_id, region, usage_type, sku, ratecode, leaseterm, breakevenpercentage, level, blocks
FROM {{evaluated_purchases}}
