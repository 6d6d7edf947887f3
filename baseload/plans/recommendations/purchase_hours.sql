-- Each evaluated purchase with each of the 720 hours of its series.
SELECT p.*, g.usage_hour, g.units
FROM {{evaluated_purchases}} p
JOIN {{usage_hour_grid}} g
  ON (g.account_id, g.region, g.usage_type)
     IS NOT DISTINCT FROM (p.account_id, p.region, p.usage_type)
