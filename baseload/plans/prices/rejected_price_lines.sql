-- The lines that do not have 24 sound fields.
SELECT file_id, catalog_name, line_no, line
FROM {{price_file_lines}} JOIN price_files USING (file_id)
WHERE NOT is_accepted
