-- Days from registration to the first dated order.
, fo AS (
  SELECT CustomerID, min(OrderDate) AS first_order, count(DISTINCT OrderID) AS orders
  FROM silver_orders WHERE OrderDate IS NOT NULL GROUP BY 1)
SELECT c.CustomerID, c.RegistrationDate, fo.first_order,
       CAST(date_diff('day', c.RegistrationDate, CAST(fo.first_order AS DATE)) AS INTEGER) AS days_to_first_order,
       fo.orders
FROM silver_customers c JOIN fo ON c.CustomerID = fo.CustomerID
