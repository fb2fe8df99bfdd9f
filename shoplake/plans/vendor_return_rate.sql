-- Share of each vendor's delivered orders that came back at least once.
, vr AS (
  SELECT VendorID, count(*) AS delivered,
         count(*) FILTER (WHERE OrderID IN (SELECT OrderID FROM silver_returns WHERE OrderID IS NOT NULL)) AS returned
  FROM silver_orders WHERE VendorID IS NOT NULL AND ActualDeliveryDate IS NOT NULL GROUP BY 1)
SELECT vr.VendorID, v.VendorName, delivered, returned, returned::DOUBLE / delivered AS return_rate
FROM vr LEFT JOIN silver_vendors v ON vr.VendorID = v.VendorID
