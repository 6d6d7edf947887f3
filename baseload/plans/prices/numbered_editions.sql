-- Each price file with its place in its catalog and the time at which the next one came.
SELECT file_id, catalog_name, published_at,
       row_number() OVER catalog AS edition_no,
       lead(published_at) OVER catalog AS replaced_at
FROM price_files
WINDOW catalog AS (PARTITION BY catalog_name ORDER BY published_at, file_id)
