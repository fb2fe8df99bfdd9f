-- Landing order rows whose customer is not among the landing customers.
SELECT * FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.CustomerID = o.CustomerID)
