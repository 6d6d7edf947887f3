-- Each distinct line against its list cost, with a margin of 1% and a millionth.
WITH priced AS (
    SELECT DISTINCT l.*, amount * price AS listed, 0.01 * abs(listed) + 0.000001 AS margin
    FROM {{monthly_lines}} l JOIN {{ondemand_prices}} USING (sku)
    WHERE listed IS NOT NULL AND cost IS NOT NULL
)
SELECT account_id, sku, usage_month,
       count(*) AS line_count,
       sum(cost)::DECIMAL(28, 8) AS billed_cost,
       sum(listed) AS list_cost,
       count(*) FILTER (cost - listed > margin) AS lines_over,
       count(*) FILTER (listed - cost > margin) AS lines_under
FROM priced
GROUP BY ALL
