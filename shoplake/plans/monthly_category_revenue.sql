-- Revenue, units and orders per month and category with the month's rank.
, mcr AS (
  SELECT strftime(OrderDate, '%Y-%m') AS month, Product_Category,
         CAST(coalesce(sum(value), 0) AS BIGINT) AS revenue, CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS units,
         count(DISTINCT OrderID) AS orders
  FROM silver_sold_lines WHERE OrderDate IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM mcr
