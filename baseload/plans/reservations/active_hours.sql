-- Each observed hour in which a reservation is active, with what the reservation costs in it.
SELECT reservation_id, account_id, product_region AS region, product_usagetype AS usage_type,
       product_sku AS sku, start_at, units, usage_hour,
       coalesce(hourly_fee, 0)::DOUBLE
           + coalesce(upfront_paid, 0)::DOUBLE / count(*) OVER (PARTITION BY reservation_id) AS cost
FROM (
    SELECT *, unnest(range(date_trunc('hour', start_at), end_at, INTERVAL 1 HOUR)) AS usage_hour
    FROM reservations
    WHERE units > 0
)
WHERE usage_hour >= start_at
QUALIFY usage_hour >= '2020-01-01' AND usage_hour < '2020-03-01'
