-- Silver products as defined by the silver prelude.
, silver_products_out AS (SELECT * FROM silver_products)
SELECT * FROM silver_products_out
