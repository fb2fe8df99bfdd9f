-- Orders, lines, units and revenue per UTC day of ordering.
, daily_out AS (
  SELECT CAST(OrderDate AS DATE) AS order_date, count(DISTINCT OrderID) AS orders, count(*) AS lines,
         CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(value), 0) AS BIGINT) AS revenue
  FROM silver_sold_lines GROUP BY 1)
SELECT * FROM daily_out
