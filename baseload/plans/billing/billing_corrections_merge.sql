-- The uncorrected lines, once each, and the lines whose last correction is an upsert.
WITH decisions AS (
    SELECT *
    FROM billing_corrections
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT DISTINCT * EXCLUDE (delivered_at) FROM billing_lines ANTI JOIN decisions USING (line_id)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, change_type) FROM decisions WHERE change_type = 'upsert'
