-- Each purchase of at least one block, replayed hour by hour.
WITH replayed AS (
    SELECT * EXCLUDE (usage_hour, units), blocks * 100 AS held,
           sum(least(greatest(units, 0), blocks * 100))::DECIMAL(28, 4) AS covered_units
    FROM {{purchase_hours}}
    WHERE blocks > 0
    GROUP BY ALL
), valued AS (
    SELECT *, covered_units * ondemandhourlycost AS avoided,
           avoided - held * 720 * adjustedpriceperunit AS cash_saved
    FROM replayed
)
SELECT account_id, region, usage_type, ratecode, blocks, covered_units,
       (held * 720 - covered_units)::DECIMAL(28, 4) AS idle_units,
       held * 720 * reservedinstancecost / (leaseterm * 8760) AS commitment_cost,
       avoided - commitment_cost AS saving,
       held * upfrontfee AS upfront_total,
       if(cash_saved > 0, 30 * upfront_total / cash_saved, NULL) AS payback_days
FROM valued
