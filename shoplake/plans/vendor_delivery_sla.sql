-- Late-delivery share and delay per vendor.
, vs AS (
  SELECT VendorID, count(*) AS delivered,
         count(*) FILTER (WHERE ActualDeliveryDate > ExpectedDeliveryDate) AS late,
         avg(CASE WHEN ActualDeliveryDate > ExpectedDeliveryDate
                  THEN (epoch(ActualDeliveryDate) - epoch(ExpectedDeliveryDate)) / 3600.0 END) AS avg_delay_hours
  FROM silver_orders
  WHERE VendorID IS NOT NULL AND ActualDeliveryDate IS NOT NULL AND ExpectedDeliveryDate IS NOT NULL GROUP BY 1)
SELECT vs.VendorID, v.VendorName, delivered, late, late::DOUBLE / delivered AS late_share, avg_delay_hours
FROM vs LEFT JOIN silver_vendors v ON vs.VendorID = v.VendorID
