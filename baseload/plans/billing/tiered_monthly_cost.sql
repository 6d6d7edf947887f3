-- The part of a month's units that each tier holds, at the tier's price.
WITH tiers AS (
    SELECT sku, range_start,
           if(endingrange = 'Inf', 'infinity'::DOUBLE, range_end) AS top,
           max(unit_price) AS price
    FROM {{numeric_rates}}
    WHERE termtype = 'OnDemand' AND range_start + top + unit_price IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT account_id, sku, usage_month, sum(coalesce(amount, 0))::DECIMAL(28, 4) AS units
    FROM {{monthly_lines}}
    WHERE sku IS NOT NULL
    GROUP BY ALL
), holdings AS (
    SELECT *, greatest(least(units::DOUBLE, top) - range_start, 0) AS holding
    FROM months LEFT JOIN tiers USING (sku)
)
SELECT account_id, sku, usage_month, units,
       sum(holding * price) AS tiered_cost,
       (count(*) FILTER (holding > 0))::INTEGER AS tiers_used
FROM holdings
GROUP BY ALL
