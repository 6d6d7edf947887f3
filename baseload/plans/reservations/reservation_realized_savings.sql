-- Each hour's demand fills the active reservations of its series, the earliest first.
WITH filled AS (
    SELECT a.*, least(units, greatest(demand - (sum(units) OVER in_turn - units), 0)) AS used
    FROM {{active_hours}} a JOIN {{held_hours}} USING (account_id, region, usage_type, usage_hour)
    WINDOW in_turn AS (
        PARTITION BY account_id, region, usage_type, usage_hour ORDER BY start_at, reservation_id
    )
)
SELECT reservation_id, account_id, region, usage_type, count(*) AS active_hours,
       sum(used)::DECIMAL(28, 4) AS used_units, active_hours * cost AS fees,
       used_units::DOUBLE * price AS avoided_cost, avoided_cost - fees AS saving
FROM filled LEFT JOIN {{ondemand_prices}} USING (sku)
GROUP BY reservation_id, account_id, region, usage_type, cost, price
