-- One row per current order line with the facts around it.
, back AS (SELECT DISTINCT OrderID FROM silver_returns)
SELECT i.OrderItemID, i.OrderID, i.ProductID, i.Quantity, o.OrderDate, o.CustomerID, o.VendorID, v.VendorName,
       p.Product_Category, c.LoyaltyTier, p.Discounted_Price AS unit_price,
       CAST(i.Quantity AS BIGINT) * p.Discounted_Price AS line_value, b.OrderID IS NOT NULL AS returned
FROM silver_order_items i LEFT JOIN silver_orders o ON i.OrderID = o.OrderID
LEFT JOIN silver_products p ON i.ProductID = p.Product_ID LEFT JOIN silver_customers c ON o.CustomerID = c.CustomerID
LEFT JOIN silver_vendors v ON o.VendorID = v.VendorID LEFT JOIN back b ON i.OrderID = b.OrderID
