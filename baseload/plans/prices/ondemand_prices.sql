-- The greatest top-tier price of each sku, by value and by text.
SELECT sku,
       max(unit_price) AS price,
       first(unit_price ORDER BY priceperunit DESC NULLS LAST) AS text_price,
       count(DISTINCT ratecode) AS rate_count
FROM {{numeric_rates}}
WHERE termtype = 'OnDemand'
  AND endingrange = 'Inf'
  AND NOT contains(coalesce(pricedescription, ''), '(free tier)')
GROUP BY sku
