-- Repeated whole rows and surplus copies per landing table.
WITH g AS (
  SELECT 'shop_customers' AS t, n FROM (SELECT *, count(*) AS n FROM shop_customers GROUP BY ALL)
  UNION ALL
  SELECT 'customer_addresses' AS t, n FROM (SELECT *, count(*) AS n FROM customer_addresses GROUP BY ALL)
  UNION ALL
  SELECT 'catalog_products' AS t, n FROM (SELECT *, count(*) AS n FROM catalog_products GROUP BY ALL)
  UNION ALL
  SELECT 'sellers' AS t, n FROM (SELECT *, count(*) AS n FROM sellers GROUP BY ALL)
  UNION ALL
  SELECT 'pay_methods' AS t, n FROM (SELECT *, count(*) AS n FROM pay_methods GROUP BY ALL)
  UNION ALL
  SELECT 'ship_methods' AS t, n FROM (SELECT *, count(*) AS n FROM ship_methods GROUP BY ALL)
  UNION ALL
  SELECT 'shop_orders' AS t, n FROM (SELECT *, count(*) AS n FROM shop_orders GROUP BY ALL)
  UNION ALL
  SELECT 'order_lines' AS t, n FROM (SELECT *, count(*) AS n FROM order_lines GROUP BY ALL)
  UNION ALL
  SELECT 'order_payments' AS t, n FROM (SELECT *, count(*) AS n FROM order_payments GROUP BY ALL)
  UNION ALL
  SELECT 'order_returns' AS t, n FROM (SELECT *, count(*) AS n FROM order_returns GROUP BY ALL))
SELECT t AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, count(*) FILTER (WHERE n > 1) AS repeated_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS surplus_copies
FROM g GROUP BY t
