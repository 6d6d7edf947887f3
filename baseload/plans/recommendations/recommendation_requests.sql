-- The purchase rule on the lines of each valid request.
WITH requests AS MATERIALIZED (
    SELECT request_id, accountid, block_size,
           try_cast(start_date AS DATE) AS opens, try_cast(end_date AS DATE) AS closes
    FROM evaluations ANTI JOIN {{rejected_requests}} USING (request_id)
), window_lines AS (
    SELECT l.*, request_id AS scope, (closes - opens) * 24 AS window_hours, block_size
    FROM {{ondemand_lines}} l
    JOIN requests ON accountid = account_id AND started_at >= opens AND started_at < closes
)
SELECT scope AS request_id, account_id, region, usage_type, sku, ratecode, window_hours,
       total_units, level, blocks
FROM {{sized_purchases}}
