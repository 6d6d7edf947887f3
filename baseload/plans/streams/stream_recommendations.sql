-- The stream ends where one run over the whole bill does.
SELECT account_id, region, usage_type, sku, ratecode, level, blocks FROM {{recommended_blocks}}
