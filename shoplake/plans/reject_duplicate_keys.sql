-- Landing order lines without any copy of an id repeated inside its batch.
WITH g AS (SELECT _commit_version, OrderItemID FROM order_lines WHERE OrderItemID IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT l.* FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g._commit_version = l._commit_version AND g.OrderItemID = l.OrderItemID)
