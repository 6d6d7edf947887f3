-- Percentiles picked from the sorted delays of each usage date.
WITH delays AS (
    SELECT DISTINCT line_id, delivered_at, line_item_usage_start_date::DATE AS usage_date,
           floor(date_diff('microsecond', line_item_usage_start_date, delivered_at) / 1e6) AS delay
    FROM billing_lines
)
SELECT usage_date,
       count(*) AS line_count,
       count(*) FILTER (delay <= 72 * 3600) AS within_72_hours,
       list(delay ORDER BY delay)[(line_count * 50 + 99) // 100]::BIGINT AS median_lag,
       list(delay ORDER BY delay)[(line_count * 99 + 99) // 100]::BIGINT AS p99_lag,
       max(delivered_at) AS complete_at
FROM delays
GROUP BY usage_date
