-- Each reservation cut at the starts of the months that it spans.
WITH months AS (
    SELECT *, unnest(range(date_trunc('month', start_at), end_at, INTERVAL 1 MONTH)) AS opens
    FROM reservations
    WHERE units > 0 AND end_at > start_at
), parts AS (
    SELECT *, epoch_us(end_at) - epoch_us(start_at) AS span,
           epoch_us(least(end_at, opens + INTERVAL 1 MONTH)) - epoch_us(greatest(start_at, opens))
               AS part
    FROM months
)
SELECT account_id, opens::DATE AS cost_month,
       count(*) AS reservation_count,
       sum(if(opens <= start_at, coalesce(upfront_paid, 0), 0))::DECIMAL(28, 2) AS upfront_cash,
       sum(coalesce(upfront_paid, 0) * (part / span)) AS amortized_upfront,
       sum(coalesce(hourly_fee, 0) * (part / 3600e6)) AS recurring_cost
FROM parts
GROUP BY ALL
