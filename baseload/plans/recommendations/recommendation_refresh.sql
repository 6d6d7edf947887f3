-- Two full computations, before and after the corrections, compared.
WITH delivered AS (SELECT DISTINCT * FROM billing_lines),
corrected AS (SELECT *, NULL AS delivered_at FROM {{billing_corrections_merge}}),
earlier AS (WITH billing_lines AS (FROM delivered) SELECT * FROM {{recommended_blocks}}),
later AS (WITH billing_lines AS (FROM corrected) SELECT * FROM {{recommended_blocks}})
SELECT coalesce(o.account_id, n.account_id) AS account_id,
       coalesce(o.region, n.region) AS region,
       coalesce(o.usage_type, n.usage_type) AS usage_type,
       coalesce(o.ratecode, n.ratecode) AS ratecode,
       CASE WHEN o.level IS NULL THEN 'added'
            WHEN n.level IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       o.level AS old_level, o.blocks AS old_blocks, n.level AS new_level, n.blocks AS new_blocks
FROM earlier o
FULL JOIN later n
  ON (o.account_id, o.region, o.usage_type, o.ratecode)
     IS NOT DISTINCT FROM (n.account_id, n.region, n.usage_type, n.ratecode)
WHERE o.level IS DISTINCT FROM n.level
