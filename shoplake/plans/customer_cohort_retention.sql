-- Monthly cohorts by first order month and their activity in later months.
, act AS (
  SELECT DISTINCT CustomerID, date_trunc('month', OrderDate) AS m
  FROM silver_orders WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL),
coh AS (SELECT CustomerID, min(m) AS cohort FROM act GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM coh GROUP BY 1),
cells AS (
  SELECT c.cohort, CAST(date_diff('month', c.cohort, a.m) AS INTEGER) AS months_since, count(*) AS active_customers
  FROM act a JOIN coh c ON a.CustomerID = c.CustomerID GROUP BY 1, 2)
SELECT strftime(cells.cohort, '%Y-%m') AS cohort_month, months_since, cohort_size, active_customers,
       active_customers::DOUBLE / cohort_size AS retention
FROM cells JOIN sizes ON cells.cohort = sizes.cohort
