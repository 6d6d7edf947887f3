-- The report over whole-number levels, counting hours at or below a level, at the newest prices.
WITH offers AS MATERIALIZED (
    SELECT * RENAME (region AS location), row_number() OVER () AS offer_no
    FROM {{stream_offers_refresh}}
), grid AS (
    SELECT account_id, region, usage_type, list(units ORDER BY usage_hour) AS hours
    FROM {{usage_hour_grid}}
    GROUP BY ALL
), series AS MATERIALIZED (
    SELECT s.*, hours, list_append(hours, 0)::DECIMAL(28, 4)[] AS usageperhour,
           row_number() OVER () AS series_no
    FROM {{usage_summary}} s
    JOIN grid g
      ON (s.account_id, s.region, s.usage_type)
         IS NOT DISTINCT FROM (g.account_id, g.region, g.usage_type)
), candidates AS (
    SELECT series_no, candidate,
           len(list_filter(usageperhour, lambda units: units <= candidate)) AS not_above,
           len(list_filter(hours, lambda units: units >= candidate)) AS reached
    FROM (
        -- The counts change only at the hourly values, so the numbers next to these stand for all.
        SELECT *, unnest(list_distinct(flatten(
            list_transform(usageperhour, lambda units: [floor(units)::BIGINT, ceil(units)::BIGINT])
        ))) AS candidate
        FROM series
    )
    WHERE candidate BETWEEN round(list_min(usageperhour)) AND round(list_max(usageperhour))
), levels AS (
    SELECT series_no, offer_no,
           coalesce(max(candidate) FILTER (not_above >= breakevenpercentage * 721), 0) AS level,
           max(if(candidate > 0 AND reached >= breakevenpercentage * 720, candidate, 0))
               AS documented_level
    FROM (SELECT series_no, sku FROM series)
    JOIN candidates USING (series_no) LEFT JOIN offers USING (sku)
    GROUP BY ALL
)
SELECT account_id, region, usage_type, series.sku, ratecode, service, platform, location,
       ondemandhourlycost * 100 AS ondemand,
       upfrontfee * 100 AS upfrontfee,
       leaseterm, purchaseoption, offeringclass,
       adjustedpriceperunit * 100 AS adjustedpriceperunit,
       reservedinstancecost * 100 AS amortizedricost,
       ondemandcostforterm * 100 AS ondemandcostforterm,
       costsavings * 100 AS totalcostsavingsforterm,
       percentsavings, breakevenpercentage, total_units AS totalusage, level // 100 AS blocks,
       total_units::DOUBLE / 721 AS averageusageperhour, resource_ids AS resourceids, usageperhour,
       level, documented_level
FROM levels JOIN series USING (series_no) LEFT JOIN offers USING (offer_no)
