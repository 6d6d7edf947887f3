-- The purchase that saves most in each series.
SELECT account_id, s.region, usage_type, ratecode, leaseterm, blocks, upfront_total, saving,
       count(*) OVER series - 1 AS alternatives,
       lead(saving) OVER (series ORDER BY saving DESC, ratecode) AS runner_up_saving
FROM {{recommendation_savings}} s JOIN {{offers_create}} USING (ratecode)
WINDOW series AS (PARTITION BY account_id, s.region, usage_type)
QUALIFY row_number() OVER (series ORDER BY saving DESC, ratecode) = 1
