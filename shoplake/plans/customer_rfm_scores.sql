-- Recency, frequency and monetary values with exact-rank scores.
, rfm AS (
  SELECT CustomerID, CAST(date_diff('day', max(CAST(OrderDate AS DATE)), DATE '2024-07-20') AS INTEGER) AS recency_days,
         count(DISTINCT OrderID) AS frequency, CAST(coalesce(sum(value), 0) AS BIGINT) AS monetary
  FROM silver_sold_lines WHERE CustomerID IS NOT NULL AND OrderDate IS NOT NULL GROUP BY 1),
rfm_n AS (SELECT count(*) AS n FROM rfm),
rfm_r AS (
  SELECT *, rank() OVER (ORDER BY recency_days ASC) AS rr, rank() OVER (ORDER BY frequency DESC) AS fr,
         rank() OVER (ORDER BY monetary DESC) AS mr FROM rfm)
SELECT CustomerID, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(5 - floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(5 - floor(5 * (mr - 1) / n) AS INTEGER) AS m_score
FROM rfm_r, rfm_n
