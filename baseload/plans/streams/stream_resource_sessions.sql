-- A line's session is told by the number of long pauses up to it.
WITH paused AS (
    SELECT *, started_at > lag(started_at) OVER resource + INTERVAL 150 MINUTE AS after_pause
    FROM {{demand_lines}}
    WHERE resource_id IS NOT NULL
    WINDOW resource AS (PARTITION BY account_id, resource_id ORDER BY started_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER resource AS session_no
    FROM paused
    WINDOW resource AS (PARTITION BY account_id, resource_id ORDER BY started_at)
)
SELECT account_id, resource_id,
       min(started_at) AS first_at,
       max(started_at) AS last_at,
       count(*) AS line_count,
       sum(amount)::DECIMAL(28, 4) AS units
FROM numbered
GROUP BY account_id, resource_id, session_no
