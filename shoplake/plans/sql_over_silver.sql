-- Orders and returned orders per payment and shipping method.
, paid AS (
  SELECT pm.MethodName AS payment_method, sm.MethodName AS shipping_method, o.OrderID
  FROM silver_payments p JOIN silver_orders o ON p.OrderID = o.OrderID
  JOIN silver_payment_methods pm ON p.PaymentMethodID = pm.PaymentMethodID
  JOIN silver_shipping_methods sm ON o.ShippingMethodID = sm.ShippingMethodID)
SELECT payment_method, shipping_method, count(DISTINCT OrderID) AS orders,
       count(DISTINCT OrderID) FILTER (WHERE OrderID IN (SELECT OrderID FROM silver_returns)) AS returned_orders,
       count(DISTINCT OrderID) FILTER (WHERE OrderID IN (SELECT OrderID FROM silver_returns))::DOUBLE
         / count(DISTINCT OrderID) AS return_rate
FROM paid GROUP BY 1, 2
