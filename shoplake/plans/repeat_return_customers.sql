-- Customers returning two or more distinct orders.
, rr AS (
  SELECT o.CustomerID, count(DISTINCT r.OrderID) AS returned_orders
  FROM silver_returns r JOIN silver_orders o ON r.OrderID = o.OrderID
  WHERE o.CustomerID IS NOT NULL GROUP BY 1 HAVING count(DISTINCT r.OrderID) >= 2),
tot AS (SELECT CustomerID, count(DISTINCT OrderID) AS total_orders FROM silver_orders GROUP BY 1)
SELECT rr.CustomerID, rr.returned_orders, tot.total_orders, rr.returned_orders::DOUBLE / tot.total_orders AS return_share
FROM rr JOIN tot ON rr.CustomerID = tot.CustomerID
