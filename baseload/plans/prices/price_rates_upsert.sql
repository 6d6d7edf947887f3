-- The last listing of each rate, withdrawn if its file has been replaced.
SELECT catalog_name, ratecode, file_id, sku, termtype, priceperunit,
       min(published_at) OVER rate AS first_published_at,
       replaced_at IS NOT NULL AS withdrawn
FROM {{price_files_load}} JOIN {{numbered_editions}} USING (file_id)
WHERE ratecode <> ''
WINDOW rate AS (PARTITION BY catalog_name, ratecode)
QUALIFY row_number() OVER (rate ORDER BY edition_no DESC, line_no DESC) = 1
