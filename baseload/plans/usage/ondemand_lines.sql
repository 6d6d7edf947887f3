-- The capacity that no reservation covers yet.
SELECT * FROM {{demand_lines}} WHERE pricing_term = 'OnDemand'
