-- The payer of every billed account.
SELECT DISTINCT line_item_usage_account_id AS account_id,
       coalesce(payer_account_id, line_item_usage_account_id) AS payer_id
FROM billing_lines LEFT JOIN accounts ON accounts.account_id = line_item_usage_account_id
