-- Silver customers from the batches committed at or before 2024-07-17 19:30 UTC.
WITH cv AS (
  SELECT * FROM shop_customers
  WHERE _commit_timestamp <= TIMESTAMPTZ '2024-07-17 19:30:00+00'
    AND CustomerID IS NOT NULL AND Email IS NOT NULL
    AND coalesce(length(CustomerID), 0) <= 50 AND coalesce(length(FirstName), 0) <= 100
    AND coalesce(length(LastName), 0) <= 100 AND coalesce(length(Email), 0) <= 255
    AND coalesce(length(PreferredPaymentMethodID), 0) <= 50),
cl AS (SELECT DISTINCT CustomerID, FirstName, LastName, Email, PhoneNumber, DateOfBirth, RegistrationDate,
                       PreferredPaymentMethodID, LoyaltyTier, _commit_version FROM cv),
cp AS (SELECT CustomerID, max(_commit_version) AS v
       FROM (SELECT CustomerID, _commit_version FROM cl GROUP BY ALL HAVING count(*) = 1) GROUP BY 1)
SELECT l.* EXCLUDE (_commit_version) FROM cl l JOIN cp ON l.CustomerID = cp.CustomerID AND l._commit_version = cp.v
