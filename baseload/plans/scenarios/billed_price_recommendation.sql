-- The purchase rule at the mean price of each series' lines that have units and a cost.
WITH billed AS (
    SELECT line_item_usage_account_id AS account_id,
           product_region AS region,
           product_usagetype AS usage_type,
           sum(line_item_unblended_cost)::DOUBLE / sum(line_item_usage_amount)::DOUBLE AS price
    FROM billing_lines SEMI JOIN {{evaluated_lines}} USING (line_id)
    WHERE line_item_usage_amount > 0 AND line_item_unblended_cost IS NOT NULL
    GROUP BY ALL
), curve AS (
    SELECT p.*, price,
           if(price > 0, reservedinstancecost / (leaseterm * 8760 * price), NULL) AS breakeven,
           count(*) OVER (
               PARTITION BY p.account_id, p.region, p.usage_type, ratecode ORDER BY units DESC
           ) AS hours_reached
    FROM {{purchase_hours}} p
    LEFT JOIN billed b
      ON (b.account_id, b.region, b.usage_type)
         IS NOT DISTINCT FROM (p.account_id, p.region, p.usage_type)
    WHERE breakevenpercentage IS NOT NULL
)
SELECT account_id, region, usage_type, ratecode, ondemandhourlycost AS list_price, blocks,
       price AS billed_price, breakeven AS billed_breakeven,
       max(if(units > 0 AND hours_reached >= breakeven * 720, floor(units)::BIGINT // 100, 0))
           AS billed_blocks
FROM curve
GROUP BY ALL
