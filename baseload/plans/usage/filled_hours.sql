-- The rows of an enclosing `wanted_hours`, each a series and a usage_hour, with their units.
SELECT w.*, coalesce(h.units, 0) AS units, h.units IS NOT NULL AS billed
FROM wanted_hours w
LEFT JOIN {{usage_hourly}} h
  ON (h.account_id, h.region, h.usage_type, h.usage_hour)
     IS NOT DISTINCT FROM (w.account_id, w.region, w.usage_type, w.usage_hour)
