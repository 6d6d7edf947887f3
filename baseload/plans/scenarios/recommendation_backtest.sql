-- Each priced purchase against the 720 hours after the evaluated ones.
WITH wanted_hours AS (
    SELECT account_id, region, usage_type, ratecode, blocks, breakevenpercentage,
           ondemandhourlycost, reservedinstancecost, leaseterm,
           unnest(range(DATE '2020-01-31', DATE '2020-03-01', INTERVAL 1 HOUR)) AS usage_hour
    FROM {{evaluated_purchases}}
    WHERE breakevenpercentage IS NOT NULL
), curve AS (
    SELECT *, count(*) OVER (
        PARTITION BY account_id, region, usage_type, ratecode ORDER BY units DESC
    ) >= breakevenpercentage * 720 AND units > 0 AS pays
    FROM {{filled_hours}}
), sized AS (
    SELECT *, max(if(pays, floor(units)::BIGINT // 100, 0)) OVER (
        PARTITION BY account_id, region, usage_type, ratecode
    ) AS hindsight_blocks
    FROM curve
), replayed AS (
    SELECT * EXCLUDE (usage_hour, units, billed, pays),
           sum(least(greatest(units, 0), blocks * 100))::DECIMAL(28, 4) AS covered_units,
           sum(least(greatest(units, 0), hindsight_blocks * 100)) AS hindsight_units
    FROM sized
    GROUP BY ALL
)
SELECT account_id, region, usage_type, ratecode, blocks, covered_units,
       covered_units * ondemandhourlycost
           - blocks * 100 * 720 * reservedinstancecost / (leaseterm * 8760) AS realized_saving,
       hindsight_blocks,
       hindsight_units * ondemandhourlycost
           - hindsight_blocks * 100 * 720 * reservedinstancecost / (leaseterm * 8760)
           AS hindsight_saving
FROM replayed
