-- Orphan rows and missing parent keys for every link between silver tables.
, links AS (
  SELECT 'orders.CustomerID' AS link, o.CustomerID AS v, o.CustomerID IN (SELECT CustomerID FROM silver_customers) AS ok FROM silver_orders o
  UNION ALL SELECT 'orders.VendorID', VendorID, VendorID IN (SELECT VendorID FROM silver_vendors) FROM silver_orders
  UNION ALL SELECT 'orders.ShippingMethodID', ShippingMethodID, ShippingMethodID IN (SELECT ShippingMethodID FROM silver_shipping_methods) FROM silver_orders
  UNION ALL SELECT 'order_items.OrderID', OrderID, OrderID IN (SELECT OrderID FROM silver_orders) FROM silver_order_items
  UNION ALL SELECT 'order_items.ProductID', ProductID, ProductID IN (SELECT Product_ID FROM silver_products) FROM silver_order_items
  UNION ALL SELECT 'payments.OrderID', OrderID, OrderID IN (SELECT OrderID FROM silver_orders) FROM silver_payments
  UNION ALL SELECT 'payments.PaymentMethodID', PaymentMethodID, PaymentMethodID IN (SELECT PaymentMethodID FROM silver_payment_methods) FROM silver_payments
  UNION ALL SELECT 'returns.OrderID', OrderID, OrderID IN (SELECT OrderID FROM silver_orders) FROM silver_returns
  UNION ALL SELECT 'addresses.CustomerID', CustomerID, CustomerID IN (SELECT CustomerID FROM silver_customers) FROM silver_addresses
  UNION ALL SELECT 'customers.PreferredPaymentMethodID', PreferredPaymentMethodID, PreferredPaymentMethodID IN (SELECT PaymentMethodID FROM silver_payment_methods) FROM silver_customers)
SELECT link, count(*) FILTER (WHERE v IS NULL OR NOT ok) AS orphan_rows,
       count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT ok) AS missing_keys
FROM links GROUP BY link
