-- Customer report (SQL form): one-order customers get a NULL frequency.
, cust_sold AS (
  SELECT s.*, c.Email FROM silver_sold_lines s JOIN silver_customers c ON s.CustomerID = c.CustomerID),
cust_agg AS (
  SELECT CustomerID, any_value(Email) AS Email, count(DISTINCT OrderID) AS NumOrders,
         sum(Quantity) AS units, CAST(sum(value) AS BIGINT) AS TotalPurchaseValue,
         date_diff('day', CAST(min(OrderDate) AS DATE), CAST(max(OrderDate) AS DATE)) AS span
  FROM cust_sold GROUP BY CustomerID),
cust_pay AS (
  SELECT o.CustomerID,
         count(*) FILTER (WHERE p.CouponUsage = 'Yes') AS coupon_used, sum(p.CouponAmount) AS coupon_amount,
         count(*) FILTER (WHERE p.GiftCardUsage = 'Yes') AS gift_used, sum(p.GiftCardAmount) AS gift_amount
  FROM silver_payments p JOIN silver_orders o ON p.OrderID = o.OrderID GROUP BY o.CustomerID)
SELECT a.CustomerID, a.Email, a.NumOrders,
       CAST(round(CAST(CAST(a.units::DOUBLE / a.NumOrders AS VARCHAR) AS DECIMAL(38, 20)), 0) AS DOUBLE) AS AvgBasketSize,
       CASE WHEN a.NumOrders > 1
            THEN CAST(round(CAST(CAST(a.span::DOUBLE / (a.NumOrders - 1) AS VARCHAR) AS DECIMAL(38, 20)), 0) AS DOUBLE)
            ELSE NULL END AS PurchaseFrequency,
       a.TotalPurchaseValue,
       CAST(round(CAST(CAST(a.TotalPurchaseValue::DOUBLE / a.NumOrders AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS AvgBasketValue,
       CAST(coalesce(p.coupon_used, 0) AS BIGINT) AS TotalCouponUsed,
       coalesce(p.coupon_amount, 0.0) AS TotalCouponAmount,
       CAST(coalesce(p.gift_used, 0) AS BIGINT) AS TotalGiftCardUsed,
       coalesce(p.gift_amount, 0.0) AS TotalGiftCardAmount
FROM cust_agg a LEFT JOIN cust_pay p ON a.CustomerID = p.CustomerID
