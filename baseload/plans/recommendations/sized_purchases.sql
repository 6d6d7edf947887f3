-- The purchase rule on an enclosing `window_lines`: capacity lines with the `scope`, `window_hours`
-- and `block_size` of the window that they are evaluated in.
WITH hours AS (
    SELECT scope, window_hours, block_size, account_id, region, usage_type, usage_hour,
           max(sku) AS sku, sum(amount) AS units
    FROM window_lines
    GROUP BY ALL
), curve AS (
    SELECT * EXCLUDE (sku),
           max(sku) OVER series AS sku,
           sum(units) OVER series AS total_units,
           count(*) OVER (series ORDER BY units DESC) AS hours_reached
    FROM hours
    WINDOW series AS (PARTITION BY scope, account_id, region, usage_type)
), offers AS MATERIALIZED (
    SELECT * RENAME (region AS location), row_number() OVER () AS offer_no FROM {{offers_create}}
), levels AS (
    SELECT scope, window_hours, block_size, account_id, region, usage_type, sku, offer_no,
           total_units::DECIMAL(28, 4) AS total_units,
           max(
               if(units > 0 AND hours_reached >= breakevenpercentage * window_hours, units, 0)
           )::DECIMAL(28, 4) AS level
    FROM curve LEFT JOIN offers USING (sku)
    GROUP BY ALL
)
SELECT levels.*, floor(level)::BIGINT // block_size AS blocks, offers.* EXCLUDE (sku, offer_no)
FROM levels LEFT JOIN offers USING (offer_no)
