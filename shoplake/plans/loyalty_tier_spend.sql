-- Spend per loyalty tier.
, lt AS (
  SELECT coalesce(c.LoyaltyTier, 'none') AS tier, count(DISTINCT s.CustomerID) AS customers,
         count(DISTINCT s.OrderID) AS orders, CAST(coalesce(sum(s.value), 0) AS BIGINT) AS revenue
  FROM silver_sold_lines s JOIN silver_customers c ON s.CustomerID = c.CustomerID GROUP BY 1)
SELECT *, revenue::DOUBLE / customers AS revenue_per_customer FROM lt
