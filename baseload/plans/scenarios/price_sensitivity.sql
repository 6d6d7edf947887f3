-- The purchase rule at five on-demand prices.
WITH priced AS (
    SELECT *, breakevenpercentage / (price_percent / 100) AS breakeven
    FROM (SELECT *, unnest([50, 70, 85, 100, 115]) AS price_percent FROM {{recommended_blocks}})
    WHERE breakevenpercentage IS NOT NULL
), levels AS (
    SELECT p.account_id, p.region, p.usage_type, ratecode, price_percent, breakeven,
           max(if(c.level > 0 AND hours_reached >= breakeven * 720, c.level, 0)) AS level
    FROM priced p
    JOIN {{exceedance_curve}} c
      ON (c.account_id, c.region, c.usage_type)
         IS NOT DISTINCT FROM (p.account_id, p.region, p.usage_type)
    GROUP BY ALL
)
SELECT *, floor(level)::BIGINT // 100 AS blocks FROM levels
