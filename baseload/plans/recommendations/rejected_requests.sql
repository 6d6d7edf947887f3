-- A date is sound if writing it out again gives the same text.
SELECT *,
       CASE WHEN NOT coalesce(strftime(try_cast(start_date AS DATE), '%Y-%m-%d') = start_date
                              AND start_date LIKE '____-__-__'
                              AND start_date >= '0001', false) THEN 'bad_start_date'
            WHEN NOT coalesce(strftime(try_cast(end_date AS DATE), '%Y-%m-%d') = end_date
                              AND end_date LIKE '____-__-__'
                              AND end_date >= '0001', false) THEN 'bad_end_date'
            WHEN start_date >= end_date THEN 'empty_period'
            WHEN accountid IS NULL THEN 'no_account'
            WHEN coalesce(block_size, 0) <= 0 THEN 'bad_block_size' END AS reason
FROM evaluations
WHERE reason IS NOT NULL
