-- Every block up to the peak, held against every hour.
WITH peaked AS (
    SELECT *, max(units) OVER (PARTITION BY account_id, region, usage_type) AS peak
    FROM {{purchase_hours}}
    WHERE breakevenpercentage IS NOT NULL
), stacked AS (
    SELECT account_id, region, usage_type, ratecode, block_no,
           ondemandhourlycost, reservedinstancecost, leaseterm,
           count(*) FILTER (units >= 100 * block_no) AS full_hours,
           sum(least(greatest(units - 100 * (block_no - 1), 0), 100))::DECIMAL(28, 4) AS used_units
    FROM (SELECT *, unnest(generate_series(1, ceil(peak / 100)::BIGINT)) AS block_no FROM peaked)
    GROUP BY ALL
)
SELECT account_id, region, usage_type, ratecode, block_no, full_hours, used_units,
       used_units * ondemandhourlycost - 100 * 720 * reservedinstancecost / (leaseterm * 8760)
           AS block_saving,
       sum(block_saving) OVER (
           PARTITION BY account_id, region, usage_type, ratecode ORDER BY block_no
       ) AS total_saving
FROM stacked
