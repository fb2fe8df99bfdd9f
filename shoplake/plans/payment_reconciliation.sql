-- Orders and payments classified by how they link.
, pr_pay AS (
  SELECT OrderID, count(*) AS payments, coalesce(sum(CouponAmount), 0.0) AS coupon_total,
         coalesce(sum(GiftCardAmount), 0.0) AS gift_card_total
  FROM silver_payments WHERE OrderID IS NOT NULL GROUP BY 1)
SELECT coalesce(o.OrderID, p.OrderID) AS OrderID,
       CASE WHEN o.OrderID IS NULL THEN 'orphan_payment' WHEN p.OrderID IS NULL THEN 'unpaid'
            WHEN p.payments = 1 THEN 'paid' ELSE 'multi_paid' END AS status,
       CAST(coalesce(p.payments, 0) AS BIGINT) AS payments,
       coalesce(p.coupon_total, 0.0) AS coupon_total, coalesce(p.gift_card_total, 0.0) AS gift_card_total
FROM silver_orders o FULL OUTER JOIN pr_pay p ON o.OrderID = p.OrderID
