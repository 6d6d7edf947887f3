-- All accepted lines, with the file's id put before each sku so that files stay apart.
SELECT * REPLACE (file_id || ':' || sku AS sku) FROM {{price_files_load}}
