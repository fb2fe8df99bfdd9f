-- Orders first received more than seven days after they were placed.
, fa AS (
  SELECT OrderID, min(_commit_version) AS first_version, arg_min(_commit_timestamp, _commit_version) AS arrived_at
  FROM shop_orders WHERE OrderID IS NOT NULL GROUP BY 1)
SELECT o.OrderID, o.OrderDate AS order_time, fa.first_version, CAST(fa.arrived_at AS TIMESTAMP) AS arrived_at,
       CAST(date_diff('day', CAST(o.OrderDate AS DATE), CAST(CAST(fa.arrived_at AS TIMESTAMP) AS DATE)) AS INTEGER) AS lag_days
FROM silver_orders o JOIN fa ON o.OrderID = fa.OrderID
WHERE o.OrderDate IS NOT NULL AND CAST(fa.arrived_at AS TIMESTAMP) > o.OrderDate + INTERVAL 168 HOUR
