-- The purchase rule on the 30 evaluated days, with all columns of each offer.
WITH window_lines AS (
    SELECT *, 0 AS scope, 720 AS window_hours, 100 AS block_size FROM {{evaluated_lines}}
)
SELECT * FROM {{sized_purchases}}
