-- Units held and demand in each of the 1440 observed hours of every series with a reservation.
WITH held AS (
    SELECT account_id, product_region AS region, product_usagetype AS usage_type, usage_hour,
           sum(if(usage_hour >= start_at AND usage_hour < end_at, units, 0))::BIGINT AS held
    FROM (
        SELECT *, unnest(range(DATE '2020-01-01', DATE '2020-03-01', INTERVAL 1 HOUR)) AS usage_hour
        FROM reservations
        WHERE units > 0
    )
    GROUP BY ALL
)
SELECT held.*, greatest(sum(amount), 0) AS demand
FROM held LEFT JOIN {{demand_lines}} USING (account_id, region, usage_type, usage_hour)
GROUP BY ALL
