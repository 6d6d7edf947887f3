-- Each line priced from the edition of its catalog that had come and was not yet replaced.
WITH price_list AS MATERIALIZED {{rates_by_file}}
SELECT account_id, servicecode, usage_month,
       count(*) AS line_count,
       count(*) - count(price) AS unpriced_lines,
       coalesce(sum(amount * price), 0) AS list_cost
FROM {{monthly_lines}} l
LEFT JOIN {{numbered_editions}}
  ON catalog_name = servicecode
 AND started_at >= published_at
 AND started_at < coalesce(replaced_at, 'infinity')
LEFT JOIN {{ondemand_prices}} p ON p.sku = file_id || ':' || l.sku
GROUP BY ALL
