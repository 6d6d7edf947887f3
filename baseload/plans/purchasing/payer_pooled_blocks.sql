-- The purchase rule with each payer in the place of its accounts.
WITH payers AS {{account_payers}},
separate AS (SELECT * FROM {{recommended_blocks}} JOIN payers USING (account_id)),
window_lines AS (
    SELECT * REPLACE (payer_id AS account_id), 0 AS scope, 720 AS window_hours, 100 AS block_size
    FROM {{evaluated_lines}} JOIN payers USING (account_id)
)
SELECT s.payer_id, p.region, p.usage_type, p.ratecode, p.sku, p.level, p.blocks,
       count(DISTINCT s.account_id) AS account_count,
       sum(if(s.ratecode IS NOT DISTINCT FROM p.ratecode, s.blocks, 0))::BIGINT AS separate_blocks
FROM {{sized_purchases}} p
JOIN separate s
  ON (s.payer_id, s.region, s.usage_type)
     IS NOT DISTINCT FROM (p.account_id, p.region, p.usage_type)
GROUP BY ALL
