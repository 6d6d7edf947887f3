-- The offer table: what a unit costs over the term, reserved and on demand.
WITH costed AS (
    SELECT f.*, u.region,
           try_cast(regexp_extract(leasecontractlength, '^[0-9]') AS INTEGER) AS years,
           years * 8760 * adjustedpriceperunit + upfrontfee AS reserved,
           years * 8760 * ondemandhourlycost AS on_demand
    FROM {{offer_fees}} f
    JOIN {{usage_type_regions}} u ON u.usagetype IS NOT DISTINCT FROM f.usagetype
)
SELECT sku, offertermcode, ratecode, platform, usagetype, region, servicename AS service,
       adjustedpriceperunit, ondemandhourlycost,
       reserved / nullif(on_demand, 0) AS breakevenpercentage,
       upfrontfee, years AS leaseterm, purchaseoption, offeringclass,
       upper(years || '::' || replace(purchaseoption, ' ', '') || '::' || offeringclass) AS "key",
       reserved AS reservedinstancecost,
       on_demand AS ondemandcostforterm,
       on_demand - reserved AS costsavings,
       costsavings / nullif(on_demand, 0) * 100 AS percentsavings
FROM costed
