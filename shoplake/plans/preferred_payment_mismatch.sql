-- Payments not made with the customer's preferred method.
, ppm AS (
  SELECT c.CustomerID, c.PreferredPaymentMethodID, count(*) AS payments,
         count(*) FILTER (WHERE p.PaymentMethodID IS NOT NULL AND p.PaymentMethodID <> c.PreferredPaymentMethodID)
           AS other_method
  FROM silver_payments p JOIN silver_orders o ON p.OrderID = o.OrderID
  JOIN silver_customers c ON o.CustomerID = c.CustomerID
  WHERE c.PreferredPaymentMethodID IS NOT NULL GROUP BY 1, 2)
SELECT *, other_method::DOUBLE / payments AS share FROM ppm
