-- Silver tables as plain SQL (DuckDB dialect) over the ten landing tables,
-- used as an independent statement of the silver rules in tests. This file
-- is a WITH prelude: report queries append their own CTEs and a SELECT.
WITH
cust_valid AS (
  SELECT * FROM shop_customers
  WHERE CustomerID IS NOT NULL AND Email IS NOT NULL
    AND coalesce(length(CustomerID), 0) <= 50 AND coalesce(length(FirstName), 0) <= 100
    AND coalesce(length(LastName), 0) <= 100 AND coalesce(length(Email), 0) <= 255
    AND coalesce(length(PreferredPaymentMethodID), 0) <= 50),
cust_lines AS (
  SELECT DISTINCT CustomerID, FirstName, LastName, Email, PhoneNumber, DateOfBirth,
         RegistrationDate, PreferredPaymentMethodID, LoyaltyTier, _commit_version
  FROM cust_valid),
cust_pick AS (
  SELECT CustomerID, max(_commit_version) AS v
  FROM (SELECT CustomerID, _commit_version FROM cust_lines GROUP BY ALL HAVING count(*) = 1)
  GROUP BY CustomerID),
silver_customers AS (
  SELECT l.* EXCLUDE (_commit_version)
  FROM cust_lines l JOIN cust_pick p ON l.CustomerID = p.CustomerID AND l._commit_version = p.v),

addr_valid AS (
  SELECT * FROM customer_addresses
  WHERE AddressID IS NOT NULL
    AND coalesce(length(AddressID), 0) <= 255 AND coalesce(length(CustomerID), 0) <= 255
    AND coalesce(length(AddressLine1), 0) <= 500 AND coalesce(length(City), 0) <= 255
    AND coalesce(length(State), 0) <= 255 AND coalesce(length(AddressType), 0) <= 255),
addr_lines AS (
  SELECT DISTINCT AddressID, CustomerID, AddressLine1, City, State, PinCode, AddressType, _commit_version
  FROM addr_valid),
addr_pick AS (
  SELECT AddressID, max(_commit_version) AS v
  FROM (SELECT AddressID, _commit_version FROM addr_lines GROUP BY ALL HAVING count(*) = 1)
  GROUP BY AddressID),
silver_addresses AS (
  SELECT l.AddressID, l.CustomerID, l.AddressLine1, l.City, l.State,
         TRY_CAST(TRY_CAST(l.PinCode AS DECIMAL(38, 18)) AS FLOAT) AS PinCode, l.AddressType
  FROM addr_lines l JOIN addr_pick p ON l.AddressID = p.AddressID AND l._commit_version = p.v),

prod_valid AS (
  SELECT * FROM catalog_products
  WHERE Product_ID IS NOT NULL AND Product_Name IS NOT NULL
    AND coalesce(length(Product_ID), 0) <= 50 AND coalesce(length(Product_Name), 0) <= 255
    AND coalesce(length(Product_Category), 0) <= 100
    AND coalesce(length(Product_Sub_Category), 0) <= 100),
prod_lines AS (
  SELECT DISTINCT Product_ID, Product_Name, Product_Category, Product_Sub_Category, Product_Rating,
         Number_of_product_ratings, Discounted_Price, Actual_Price, _commit_version
  FROM prod_valid),
prod_pick AS (
  SELECT Product_ID, max(_commit_version) AS v
  FROM (SELECT Product_ID, _commit_version FROM prod_lines GROUP BY ALL HAVING count(*) = 1)
  GROUP BY Product_ID),
silver_products AS (
  SELECT l.Product_ID, l.Product_Name, l.Product_Category, l.Product_Sub_Category,
         TRY_CAST(TRY_CAST(l.Product_Rating AS DECIMAL(38, 18)) AS DOUBLE) AS Product_Rating,
         TRY_CAST(TRY_CAST(l.Number_of_product_ratings AS DECIMAL(38, 18)) AS DOUBLE) AS Number_of_product_ratings,
         TRY_CAST(trunc(TRY_CAST(regexp_replace(l.Discounted_Price, '[₹,]', '', 'g') AS DECIMAL(38, 18))) AS INTEGER) AS Discounted_Price,
         TRY_CAST(trunc(TRY_CAST(regexp_replace(l.Actual_Price, '[₹,]', '', 'g') AS DECIMAL(38, 18))) AS INTEGER) AS Actual_Price
  FROM prod_lines l JOIN prod_pick p ON l.Product_ID = p.Product_ID AND l._commit_version = p.v),

vend_valid AS (
  SELECT * FROM sellers
  WHERE VendorID IS NOT NULL AND coalesce(length(VendorID), 0) <= 50
    AND coalesce(length(VendorName), 0) <= 255),
vend_lines AS (SELECT DISTINCT VendorID, VendorName, _commit_version FROM vend_valid),
vend_pick AS (
  SELECT VendorID, max(_commit_version) AS v
  FROM (SELECT VendorID, _commit_version FROM vend_lines GROUP BY ALL HAVING count(*) = 1)
  GROUP BY VendorID),
silver_vendors AS (
  SELECT l.VendorID, l.VendorName
  FROM vend_lines l JOIN vend_pick p ON l.VendorID = p.VendorID AND l._commit_version = p.v),

silver_payment_methods AS (SELECT PaymentMethodID, MethodName FROM pay_methods),
silver_shipping_methods AS (SELECT ShippingMethodID, MethodName, Cost_Rs FROM ship_methods),

ord_valid AS (
  SELECT * FROM shop_orders
  WHERE OrderID IS NOT NULL
    AND coalesce(length(OrderID), 0) <= 50 AND coalesce(length(CustomerID), 0) <= 50
    AND coalesce(length(ShippingMethodID), 0) <= 50 AND coalesce(length(VendorID), 0) <= 50),
ord_lines AS (
  SELECT DISTINCT OrderID, CustomerID, OrderDate, ShippingDate, ExpectedDeliveryDate,
         ActualDeliveryDate, ShippingMethodID, VendorID, _commit_version
  FROM ord_valid),
ord_pick AS (
  SELECT OrderID, max(_commit_version) AS v
  FROM (SELECT OrderID, _commit_version FROM ord_lines GROUP BY ALL HAVING count(*) = 1)
  GROUP BY OrderID),
silver_orders AS (
  SELECT l.OrderID, l.CustomerID,
    CASE WHEN regexp_full_match(l.OrderDate, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}\.[0-9]{2}')
         THEN try_strptime(l.OrderDate, '%d-%m-%Y %H.%M') END AS OrderDate,
    CASE WHEN regexp_full_match(l.ShippingDate, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}\.[0-9]{2}')
         THEN try_strptime(l.ShippingDate, '%d-%m-%Y %H.%M') END AS ShippingDate,
    CASE WHEN regexp_full_match(l.ExpectedDeliveryDate, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}\.[0-9]{2}')
         THEN try_strptime(l.ExpectedDeliveryDate, '%d-%m-%Y %H.%M') END AS ExpectedDeliveryDate,
    CASE WHEN regexp_full_match(l.ActualDeliveryDate, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}\.[0-9]{2}')
         THEN try_strptime(l.ActualDeliveryDate, '%d-%m-%Y %H.%M') END AS ActualDeliveryDate,
    l.ShippingMethodID, l.VendorID
  FROM ord_lines l JOIN ord_pick p ON l.OrderID = p.OrderID AND l._commit_version = p.v),

oi_valid AS (
  SELECT * FROM order_lines WHERE OrderItemID IS NOT NULL AND length(OrderItemID) <= 50),
oi_pick AS (
  SELECT OrderItemID, max(_commit_version) AS v
  FROM (SELECT OrderItemID, _commit_version FROM oi_valid GROUP BY ALL HAVING count(*) = 1)
  GROUP BY OrderItemID),
silver_order_items AS (
  SELECT l.OrderItemID, l.OrderID, l.ProductID, l.Quantity
  FROM oi_valid l JOIN oi_pick p ON l.OrderItemID = p.OrderItemID AND l._commit_version = p.v),

pay_valid AS (
  SELECT * FROM order_payments
  WHERE PaymentID IS NOT NULL
    AND coalesce(length(PaymentID), 0) <= 50 AND coalesce(length(OrderID), 0) <= 50
    AND coalesce(length(GiftCardUsage), 0) <= 30 AND coalesce(length(CouponUsage), 0) <= 30
    AND coalesce(length(PaymentMethodID), 0) <= 50),
pay_lines AS (
  SELECT DISTINCT PaymentID, OrderID, PaymentDate, GiftCardUsage, GiftCardAmount, CouponUsage,
         CouponAmount, PaymentMethodID, _commit_version
  FROM pay_valid),
pay_pick AS (
  SELECT PaymentID, max(_commit_version) AS v
  FROM (SELECT PaymentID, _commit_version FROM pay_lines GROUP BY ALL HAVING count(*) = 1)
  GROUP BY PaymentID),
silver_payments AS (
  SELECT l.PaymentID, l.OrderID,
    CASE WHEN regexp_full_match(l.PaymentDate, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}\.[0-9]{2}')
         THEN try_strptime(l.PaymentDate, '%d-%m-%Y %H.%M') END AS PaymentDate,
    l.GiftCardUsage, l.GiftCardAmount, l.CouponUsage, l.CouponAmount, l.PaymentMethodID
  FROM pay_lines l JOIN pay_pick p ON l.PaymentID = p.PaymentID AND l._commit_version = p.v),

silver_returns AS (
  SELECT OrderID, Return_reason
  FROM (SELECT DISTINCT OrderID, Return_reason, _source_file FROM order_returns
        WHERE OrderID IS NOT NULL AND length(OrderID) <= 50
          AND coalesce(length(Return_reason), 0) <= 500)),

silver_sold_lines AS (
  SELECT i.OrderItemID, i.OrderID, i.ProductID, i.Quantity, o.CustomerID, o.VendorID, o.OrderDate,
         o.ShippingDate, o.ActualDeliveryDate, p.Product_Category, p.Product_Name,
         p.Discounted_Price, p.Actual_Price, p.Product_Rating,
         CAST(i.Quantity AS BIGINT) * p.Discounted_Price AS value
  FROM silver_order_items i
  JOIN silver_orders o ON i.OrderID = o.OrderID
  JOIN silver_products p ON i.ProductID = p.Product_ID)
