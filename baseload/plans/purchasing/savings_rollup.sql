-- The plan once for each scope, keeping only the columns that the scope groups by.
SELECT scope,
       if(scope IN ('account', 'payer'), payer_id, NULL) AS payer_id,
       if(scope = 'account', account_id, NULL) AS account_id,
       if(scope = 'region', region, NULL) AS region,
       count(*) AS series_count,
       sum(blocks)::BIGINT AS blocks,
       sum(upfront_total) AS upfront_total,
       sum(saving) AS saving
FROM (
    SELECT *, unnest(['account', 'payer', 'region', 'all']) AS scope
    FROM {{best_offer_plan}} JOIN {{account_payers}} USING (account_id)
)
GROUP BY ALL
