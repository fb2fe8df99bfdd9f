-- Silver orders as defined by the silver prelude.
, silver_orders_out AS (SELECT * FROM silver_orders)
SELECT * FROM silver_orders_out
