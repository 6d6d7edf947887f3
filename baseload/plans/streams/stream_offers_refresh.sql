-- The offers of the files that have not been replaced.
SELECT catalog_name, o.*
FROM {{offers_append}} o JOIN {{numbered_editions}} USING (file_id)
WHERE replaced_at IS NULL
