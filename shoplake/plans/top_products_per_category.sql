-- Top three products by revenue per category, ties kept.
, tpc AS (
  SELECT ProductID, Product_Category, any_value(Product_Name) AS Product_Name,
         CAST(coalesce(sum(value), 0) AS BIGINT) AS revenue, CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS units
  FROM silver_sold_lines GROUP BY ProductID, Product_Category),
tpc_ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY Product_Category ORDER BY revenue DESC) AS INTEGER) AS rank FROM tpc)
SELECT Product_Category, ProductID AS Product_ID, Product_Name, revenue, units, rank FROM tpc_ranked WHERE rank <= 3
