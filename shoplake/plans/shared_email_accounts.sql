-- Emails used by several current accounts, case and surrounding spaces ignored.
, se AS (SELECT DISTINCT lower(trim(Email)) AS email_norm, CustomerID FROM silver_customers WHERE Email IS NOT NULL)
SELECT email_norm, count(*) AS accounts, list_sort(list(CustomerID)) AS customer_ids
FROM se GROUP BY 1 HAVING count(*) >= 2
