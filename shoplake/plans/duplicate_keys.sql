-- Key values on more than one landing row.
WITH k AS (
  SELECT 'shop_customers' AS table_name, CustomerID AS key_value FROM shop_customers
  UNION ALL SELECT 'customer_addresses', AddressID FROM customer_addresses
  UNION ALL SELECT 'catalog_products', Product_ID FROM catalog_products
  UNION ALL SELECT 'sellers', VendorID FROM sellers
  UNION ALL SELECT 'pay_methods', PaymentMethodID FROM pay_methods
  UNION ALL SELECT 'ship_methods', ShippingMethodID FROM ship_methods
  UNION ALL SELECT 'shop_orders', OrderID FROM shop_orders
  UNION ALL SELECT 'order_lines', OrderItemID FROM order_lines
  UNION ALL SELECT 'order_payments', PaymentID FROM order_payments)
SELECT table_name, key_value, count(*) AS key_count FROM k GROUP BY ALL HAVING count(*) > 1
