-- Each level cut down to whole blocks of four sizes, and replayed hour by hour.
WITH sized AS (
    SELECT *, floor(level)::BIGINT // size AS bought
    FROM (SELECT *, unnest([1, 10, 100, 1000]) AS size FROM {{purchase_hours}})
    WHERE breakevenpercentage IS NOT NULL
)
SELECT account_id, region, usage_type, ratecode, size AS block_size, level, bought AS blocks,
       sum(least(greatest(units, 0), bought * size)) * max(ondemandhourlycost)
           - max(bought * size * 720 * reservedinstancecost / (leaseterm * 8760)) AS saving
FROM sized
GROUP BY ALL
