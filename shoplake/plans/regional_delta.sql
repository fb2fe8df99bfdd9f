-- Regional report over orders and lines first inserted at or after 2024-07-17 19:34 UTC
-- (current silver rows), with full products, addresses, returns and vendors.
, delta_order_keys AS (
  SELECT OrderID FROM shop_orders WHERE OrderID IS NOT NULL GROUP BY OrderID
  HAVING min(_commit_timestamp) >= TIMESTAMPTZ '2024-07-17 19:34:00+00'),
delta_item_keys AS (
  SELECT OrderItemID FROM order_lines WHERE OrderItemID IS NOT NULL GROUP BY OrderItemID
  HAVING min(_commit_timestamp) >= TIMESTAMPTZ '2024-07-17 19:34:00+00'),
delta_sold_lines AS (
  SELECT s.* FROM silver_sold_lines s
  WHERE s.OrderID IN (SELECT OrderID FROM delta_order_keys)
    AND s.OrderItemID IN (SELECT OrderItemID FROM delta_item_keys)),
regional_rows AS (
  SELECT a.State, a.City, s.CustomerID, s.OrderID, s.ProductID, s.Quantity, s.value,
         r.OrderID AS returned_order, s.ShippingDate, s.ActualDeliveryDate
  FROM delta_sold_lines s
  JOIN silver_addresses a ON s.CustomerID = a.CustomerID
  LEFT JOIN silver_returns r ON s.OrderID = r.OrderID),
regional_totals AS (
  SELECT State, City,
         count(DISTINCT CustomerID) AS TotalCustomers,
         count(DISTINCT OrderID) AS TotalOrders,
         count(ProductID) AS TotalProductsSold,
         CAST(coalesce(sum(CASE WHEN returned_order IS NOT NULL THEN Quantity ELSE 0 END), 0) AS BIGINT)
           AS TotalProductsReturned,
         count(DISTINCT returned_order) AS returned_orders,
         CAST(sum(value) AS BIGINT) AS TotalRevenue,
         avg(date_diff('day', CAST(ShippingDate AS DATE), CAST(ActualDeliveryDate AS DATE))) AS avg_days
  FROM regional_rows GROUP BY State, City),
regional_vendor AS (
  SELECT a.State, a.City, v.VendorName, sum(s.value) AS revenue
  FROM delta_sold_lines s
  JOIN silver_addresses a ON s.CustomerID = a.CustomerID
  JOIN silver_vendors v ON s.VendorID = v.VendorID
  GROUP BY a.State, a.City, v.VendorName),
regional_top AS (
  SELECT State, City, VendorName
  FROM (SELECT *, rank() OVER (PARTITION BY State, City ORDER BY revenue DESC NULLS LAST) AS rk
        FROM regional_vendor)
  WHERE rk = 1)
SELECT t.State, t.City, t.TotalCustomers, t.TotalOrders, t.TotalProductsSold, t.TotalProductsReturned,
       CAST(round(CAST(CAST(t.returned_orders * 100.0::DOUBLE / t.TotalOrders AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
         AS ReturnRate,
       t.TotalRevenue,
       top.VendorName AS TopVendorByRevenue,
       CAST(round(CAST(CAST(t.avg_days AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS AvgDeliveryTime
FROM regional_totals t
LEFT JOIN regional_top top ON t.State = top.State AND t.City = top.City
