-- Discount depth per product category.
, dd AS (
  SELECT Product_Category, (Actual_Price - Discounted_Price) * 100.0::DOUBLE / Actual_Price AS pct,
         Discounted_Price > Actual_Price AS above
  FROM silver_products
  WHERE Discounted_Price IS NOT NULL AND Actual_Price IS NOT NULL AND Actual_Price > 0)
SELECT Product_Category, count(*) AS products, avg(pct) AS avg_discount_pct, max(pct) AS max_discount_pct,
       count(*) FILTER (WHERE above) AS above_list
FROM dd GROUP BY 1
