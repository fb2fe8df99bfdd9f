-- Revenue of monthly first-order cohorts per customer, month by month and accumulated.
, act AS (
  SELECT o.CustomerID, date_trunc('month', o.OrderDate) AS m,
         (SELECT sum(i.Quantity * p.Discounted_Price) FROM silver_order_items i JOIN silver_products p ON i.ProductID = p.Product_ID
          WHERE i.OrderID = o.OrderID) AS value
  FROM silver_orders o WHERE o.CustomerID IS NOT NULL AND o.OrderDate IS NOT NULL),
coh AS (SELECT CustomerID, min(m) AS cohort FROM act GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM coh GROUP BY 1),
cells AS (
  SELECT c.cohort, CAST(date_diff('month', c.cohort, a.m) AS INTEGER) AS months_since, coalesce(sum(a.value), 0) AS revenue
  FROM act a JOIN coh c ON a.CustomerID = c.CustomerID GROUP BY 1, 2)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, c.months_since, s.cohort_size, c.revenue::BIGINT AS revenue,
       c.revenue::DOUBLE / s.cohort_size AS spend_per_customer,
       (SELECT sum(e.revenue) FROM cells e WHERE e.cohort = c.cohort AND e.months_since <= c.months_since)::DOUBLE / s.cohort_size AS lifetime_value
FROM cells c JOIN sizes s ON c.cohort = s.cohort
