-- Silver order_items as defined by the silver prelude.
, silver_order_items_out AS (SELECT * FROM silver_order_items)
SELECT * FROM silver_order_items_out
