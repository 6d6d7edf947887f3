-- The first day of the bill and the day after its last.
SELECT min(line_item_usage_start_date)::DATE AS opens,
       max(line_item_usage_start_date)::DATE + 1 AS closes
FROM billing_lines
