-- Spend by the buyer's age band at each order.
, ab AS (
  SELECT s.CustomerID, s.OrderID, s.value,
         CASE WHEN c.DateOfBirth IS NULL OR s.OrderDate IS NULL THEN NULL
              ELSE year(CAST(s.OrderDate AS DATE)) - year(c.DateOfBirth)
                   - CASE WHEN month(CAST(s.OrderDate AS DATE)) < month(c.DateOfBirth)
                            OR (month(CAST(s.OrderDate AS DATE)) = month(c.DateOfBirth)
                                AND day(CAST(s.OrderDate AS DATE)) < day(c.DateOfBirth)) THEN 1 ELSE 0 END
         END AS age
  FROM silver_sold_lines s JOIN silver_customers c ON s.CustomerID = c.CustomerID)
SELECT CASE WHEN age IS NULL OR age < 0 OR age > 110 THEN 'unknown' WHEN age < 18 THEN '<18'
            WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
            WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS band,
       count(DISTINCT CustomerID) AS customers, count(DISTINCT OrderID) AS orders,
       CAST(coalesce(sum(value), 0) AS BIGINT) AS revenue
FROM ab GROUP BY 1
