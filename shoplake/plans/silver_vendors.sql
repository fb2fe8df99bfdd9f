-- Silver vendors as defined by the silver prelude.
, silver_vendors_out AS (SELECT * FROM silver_vendors)
SELECT * FROM silver_vendors_out
