-- NULLs per column of every landing table.
SELECT table_name, column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  SELECT 'shop_customers' AS table_name, * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_customers) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'customer_addresses', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM customer_addresses) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'catalog_products', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM catalog_products) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'sellers', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM sellers) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'pay_methods', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM pay_methods) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'ship_methods', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ship_methods) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'shop_orders', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_orders) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'order_lines', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM order_lines) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'order_payments', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM order_payments) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
  UNION ALL SELECT 'order_returns', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM order_returns) ON COLUMNS(*) INTO NAME column_name VALUE null_count))
