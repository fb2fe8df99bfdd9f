-- Landing order lines whose id repeats inside its batch (NULL ids one group per batch).
WITH g AS (SELECT _commit_version, OrderItemID, count(*) AS duplicate_count FROM order_lines GROUP BY ALL HAVING count(*) > 1)
SELECT l.*, g.duplicate_count FROM order_lines l
JOIN g ON l._commit_version = g._commit_version AND l.OrderItemID IS NOT DISTINCT FROM g.OrderItemID
