-- Every possible window of each account, held against each of its reservations.
WITH lines AS {{ondemand_lines}},
free AS (
    SELECT account_id, count(*) AS free_windows, max(start_date) AS start_date
    FROM (
        SELECT account_id, unnest((
            SELECT generate_series(opens, closes - 30, INTERVAL 1 DAY) FROM {{billed_days}}
        ))::DATE AS start_date
        FROM (SELECT DISTINCT account_id FROM lines)
    ) w
    WHERE NOT EXISTS (
        FROM reservations r
        WHERE r.account_id = w.account_id AND units > 0
          AND greatest(start_at, w.start_date) < least(end_at, w.start_date + 30)
    )
    GROUP BY account_id
)
SELECT account_id, coalesce(free_windows, 0) AS free_windows, start_date,
       start_date + 30 AS end_date,
       sum(amount * (started_at::DATE - start_date BETWEEN 0 AND 29)::INTEGER)::DECIMAL(28, 4)
           AS total_units
FROM lines LEFT JOIN free USING (account_id)
GROUP BY ALL
