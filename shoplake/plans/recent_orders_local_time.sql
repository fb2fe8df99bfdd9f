-- Orders since the start of yesterday, New York time (now pinned at 2024-07-20 01:00 UTC).
, ny AS (SELECT OrderID, OrderDate, timezone('America/New_York', timezone('UTC', OrderDate)) AS local_order_time
         FROM silver_orders WHERE OrderDate IS NOT NULL),
nw AS (SELECT timezone('America/New_York', timezone('UTC', TIMESTAMP '2024-07-20 01:00:00')) AS local_now)
SELECT OrderID, OrderDate, local_order_time, local_order_time >= local_now - INTERVAL 2 HOUR AS within_two_hours
FROM ny, nw
WHERE local_order_time >= CAST(CAST(local_now AS DATE) - INTERVAL 1 DAY AS TIMESTAMP)
