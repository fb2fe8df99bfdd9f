-- Delivery counts, lateness, transit time and cost per shipping method.
, dp AS (
  SELECT o.ShippingMethodID, m.MethodName, count(*) AS orders,
         count(o.ActualDeliveryDate) AS delivered,
         count(*) FILTER (WHERE o.ActualDeliveryDate IS NOT NULL AND o.ExpectedDeliveryDate IS NOT NULL
                          AND o.ActualDeliveryDate > o.ExpectedDeliveryDate) AS late,
         avg((epoch(o.ActualDeliveryDate) - epoch(o.ShippingDate)) / 86400.0) AS avg_transit_days,
         CAST(sum(m.Cost_Rs) AS BIGINT) AS shipping_cost
  FROM silver_orders o LEFT JOIN silver_shipping_methods m ON o.ShippingMethodID = m.ShippingMethodID
  GROUP BY 1, 2)
SELECT ShippingMethodID, MethodName, orders, delivered, late,
       CASE WHEN delivered > 0 THEN (delivered - late)::DOUBLE / delivered END AS on_time_rate,
       avg_transit_days, shipping_cost
FROM dp
