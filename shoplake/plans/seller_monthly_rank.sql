-- Vendor revenue rank per month and in the previous calendar month.
, smr AS (
  SELECT strftime(OrderDate, '%Y-%m') AS month, VendorID, CAST(coalesce(sum(value), 0) AS BIGINT) AS revenue
  FROM silver_sold_lines WHERE OrderDate IS NOT NULL AND VendorID IS NOT NULL GROUP BY 1, 2),
smr_ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM smr)
SELECT r.month, r.VendorID, v.VendorName, r.revenue, r.revenue_rank, p.revenue_rank AS prev_month_rank
FROM smr_ranked r
LEFT JOIN smr_ranked p ON p.VendorID = r.VendorID
  AND strftime(CAST(p.month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = r.month
LEFT JOIN silver_vendors v ON v.VendorID = r.VendorID
