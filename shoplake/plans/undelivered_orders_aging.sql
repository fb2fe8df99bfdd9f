-- Open orders by age bucket and shipping state.
, ua AS (
  SELECT OrderDate, ShippingDate IS NOT NULL AS shipped,
         floor((epoch(TIMESTAMP '2024-07-20 00:00:00') - epoch(OrderDate)) / 86400) AS age
  FROM silver_orders WHERE OrderDate IS NOT NULL AND ActualDeliveryDate IS NULL)
SELECT CASE WHEN age <= 2 THEN '0-2' WHEN age <= 7 THEN '3-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END AS age_bucket,
       shipped, count(*) AS orders, min(OrderDate) AS oldest_order
FROM ua GROUP BY 1, 2
