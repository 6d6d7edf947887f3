-- The purchase rule on a series once for each resource, without that resource's amounts.
WITH lines AS {{evaluated_lines}},
resources AS (
    SELECT DISTINCT account_id, region, usage_type, resource_id AS scope
    FROM lines
    WHERE resource_id IS NOT NULL
), planned AS {{best_offer_plan}},
window_lines AS (
    SELECT l.* REPLACE (if(resource_id = scope, 0, amount) AS amount),
           scope, 720 AS window_hours, 100 AS block_size
    FROM lines l
    JOIN resources r
      ON (r.account_id, r.region, r.usage_type)
         IS NOT DISTINCT FROM (l.account_id, l.region, l.usage_type)
)
SELECT p.account_id, p.region, p.usage_type, scope AS resource_id, p.blocks,
       w.level AS level_without, w.blocks AS blocks_without
FROM planned p
JOIN {{sized_purchases}} w
  ON (w.account_id, w.region, w.usage_type, w.ratecode)
     IS NOT DISTINCT FROM (p.account_id, p.region, p.usage_type, p.ratecode)
