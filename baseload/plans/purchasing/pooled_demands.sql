-- The demand of each account in each hour, for every pooled purchase that it shares.
SELECT p.payer_id, p.region, p.usage_type, ratecode, account_id, usage_hour,
       blocks * 100 AS held, greatest(units, 0) AS demand
FROM {{usage_hour_grid}} g
JOIN {{account_payers}} a USING (account_id)
JOIN {{payer_pooled_blocks}} p
  ON (a.payer_id, g.region, g.usage_type) IS NOT DISTINCT FROM (p.payer_id, p.region, p.usage_type)
WHERE blocks > 0
