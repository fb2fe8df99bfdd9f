-- One invoice per order.
, inv AS (
  SELECT o.OrderID, o.CustomerID,
    coalesce((SELECT sum(CAST(i.Quantity AS BIGINT) * p.Discounted_Price) FROM silver_order_items i
              LEFT JOIN silver_products p ON i.ProductID = p.Product_ID WHERE i.OrderID = o.OrderID), 0)::BIGINT AS goods_value,
    coalesce((SELECT count(*) FILTER (WHERE i.Quantity * p.Discounted_Price IS NULL) FROM silver_order_items i
              LEFT JOIN silver_products p ON i.ProductID = p.Product_ID WHERE i.OrderID = o.OrderID), 0)::BIGINT AS unpriced_lines,
    coalesce((SELECT m.Cost_Rs FROM silver_shipping_methods m WHERE m.ShippingMethodID = o.ShippingMethodID), 0)::BIGINT AS shipping_cost,
    coalesce((SELECT sum(y.CouponAmount) FROM silver_payments y WHERE y.OrderID = o.OrderID), 0)::DOUBLE AS coupon_total,
    coalesce((SELECT sum(y.GiftCardAmount) FROM silver_payments y WHERE y.OrderID = o.OrderID), 0)::DOUBLE AS gift_card_total,
    o.OrderID IN (SELECT OrderID FROM silver_returns) AS returned
  FROM silver_orders o)
SELECT OrderID, CustomerID, goods_value, unpriced_lines, shipping_cost, coupon_total, gift_card_total,
       goods_value + shipping_cost - coupon_total - gift_card_total AS amount_due, returned
FROM inv
