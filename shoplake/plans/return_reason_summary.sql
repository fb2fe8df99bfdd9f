-- Returns per normalised reason label.
, rl AS (
  SELECT OrderID, lower(trim(split_part(split_part(replace(replace(Return_reason, chr(13) || chr(10), chr(10)), chr(13), chr(10)), chr(10), 1), ' - ', 1))) AS l
  FROM silver_returns)
SELECT CASE WHEN l IS NULL OR l = '' THEN 'unknown' ELSE l END AS label, count(*) AS return_rows,
       count(DISTINCT OrderID) AS orders
FROM rl GROUP BY 1
