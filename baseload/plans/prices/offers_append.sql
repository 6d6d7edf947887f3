-- The offers of each price file by itself.
WITH price_list AS MATERIALIZED {{rates_by_file}}
SELECT split_part(sku, ':', 1)::BIGINT AS file_id,
       * REPLACE (substr(sku, instr(sku, ':') + 1) AS sku)
FROM {{offers_create}}
