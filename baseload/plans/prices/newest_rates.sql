-- The accepted lines of each catalog's newest file.
SELECT *
FROM {{price_files_load}}
WHERE file_id IN (SELECT file_id FROM {{numbered_editions}} WHERE replaced_at IS NULL)
