-- Silver customers as defined by the silver prelude.
, silver_customers_out AS (SELECT * FROM silver_customers)
SELECT * FROM silver_customers_out
