-- The accepted lines of the price files, cut into their fields.
WITH cut AS (
    SELECT file_id, line_no,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda x: if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x)
           ) AS f
    FROM {{price_file_lines}}
    WHERE is_accepted
)
SELECT file_id, line_no, f[1] AS sku, f[2] AS offertermcode, f[3] AS ratecode, f[4] AS termtype,
       f[5] AS pricedescription, f[6] AS effectivedate, f[7] AS startingrange, f[8] AS endingrange,
       f[9] AS unit, f[10] AS priceperunit, f[11] AS currency, f[12] AS leasecontractlength,
       f[13] AS purchaseoption, f[14] AS offeringclass, f[15] AS product_family,
       f[16] AS servicecode, f[17] AS location, f[18] AS location_type, f[19] AS volume_type,
       f[20] AS product_group, f[21] AS group_description, f[22] AS usagetype, f[23] AS operation,
       f[24] AS servicename
FROM cut
