-- City names found in more than one state.
, cn AS (SELECT City, State, count(*) AS n FROM silver_addresses
         WHERE City IS NOT NULL AND State IS NOT NULL GROUP BY 1, 2)
SELECT City, list_sort(list(State)) AS states, CAST(sum(n) AS BIGINT) AS addresses
FROM cn GROUP BY City HAVING count(*) >= 2
