-- Product revenue at the price known when the order was placed, and at the current price.
, price_states AS (
  SELECT Product_ID, _commit_version AS v, any_value(committed_at) AS known_at,
         any_value(TRY_CAST(trunc(TRY_CAST(regexp_replace(Discounted_Price, '[₹,]', '', 'g') AS DECIMAL(38, 18))) AS INTEGER)) AS price
  FROM prod_lines l JOIN (SELECT _commit_version AS cv, max(_commit_timestamp) AS committed_at FROM catalog_products GROUP BY 1) c
    ON l._commit_version = c.cv
  GROUP BY Product_ID, _commit_version HAVING count(*) = 1),
sold AS (
  SELECT i.OrderItemID, i.ProductID, i.Quantity, p.Discounted_Price AS today, o.OrderDate
  FROM silver_order_items i JOIN silver_orders o ON i.OrderID = o.OrderID JOIN silver_products p ON i.ProductID = p.Product_ID
  WHERE o.OrderDate IS NOT NULL),
chosen AS (
  SELECT s.OrderItemID, coalesce(max(v) FILTER (WHERE timezone('UTC', known_at) <= s.OrderDate), min(v)) AS v
  FROM sold s JOIN price_states x ON s.ProductID = x.Product_ID GROUP BY 1)
SELECT s.ProductID AS Product_ID, coalesce(sum(Quantity), 0)::BIGINT AS units,
       coalesce(sum(Quantity * x.price), 0)::BIGINT AS revenue_at_sale, coalesce(sum(Quantity * today), 0)::BIGINT AS revenue_today,
       (coalesce(sum(Quantity * today), 0) - coalesce(sum(Quantity * x.price), 0))::BIGINT AS difference
FROM sold s JOIN chosen c ON s.OrderItemID = c.OrderItemID JOIN price_states x ON x.Product_ID = s.ProductID AND x.v = c.v
GROUP BY 1
