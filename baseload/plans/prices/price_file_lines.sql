-- The non-empty lines below the header of each price file, and whether they have 24 sound fields.
SELECT *, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){24}') AS is_accepted
FROM (
    SELECT file_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
    FROM (SELECT file_id, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM price_files)
)
WHERE line_no > 6 AND line <> ''
