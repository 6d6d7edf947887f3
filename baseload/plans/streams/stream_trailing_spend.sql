-- Each priced line in the seven windows that hold it.
SELECT account_id, window_end,
       sum(amount)::DECIMAL(28, 4) AS units,
       coalesce(sum(amount * price), 0) AS list_cost,
       count(*) - count(price) AS unpriced_lines
FROM (
    SELECT *, started_at::DATE + unnest(range(1, 8))::INTEGER AS window_end
    FROM {{ondemand_lines}} LEFT JOIN {{ondemand_prices}} USING (sku)
)
GROUP BY ALL
