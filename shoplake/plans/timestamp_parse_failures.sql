-- Landing time texts that do not parse, per column.
WITH tp AS (
  SELECT 'shop_orders' AS table_name, 'OrderDate' AS column_name, OrderDate AS x FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'ShippingDate', ShippingDate FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'ExpectedDeliveryDate', ExpectedDeliveryDate FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'ActualDeliveryDate', ActualDeliveryDate FROM shop_orders
  UNION ALL SELECT 'order_payments', 'PaymentDate', PaymentDate FROM order_payments),
tpf AS (
  SELECT *, trim(x) = '' AS is_empty,
         x IS NOT NULL AND trim(x) <> '' AND NOT coalesce(regexp_full_match(x, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}\.[0-9]{2}')
             AND try_strptime(x, '%d-%m-%Y %H.%M') IS NOT NULL, false) AS is_failed
  FROM tp)
SELECT table_name, column_name, count(x) AS total, count(*) FILTER (WHERE is_empty) AS empty,
       count(*) FILTER (WHERE is_failed) AS failed, min(CASE WHEN is_failed THEN x END) AS min_failed_text
FROM tpf GROUP BY 1, 2
