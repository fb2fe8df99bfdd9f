-- Pin code quality of the landing rows chosen as current addresses.
, pq AS (
  SELECT l.State, l.PinCode FROM addr_lines l JOIN addr_pick p ON l.AddressID = p.AddressID AND l._commit_version = p.v)
SELECT State, count(*) AS addresses,
       count(*) FILTER (WHERE PinCode IS NULL OR PinCode = '') AS missing,
       count(*) FILTER (WHERE PinCode <> '' AND NOT regexp_full_match(PinCode, '[0-9]{6}')) AS malformed,
       count(*) FILTER (WHERE regexp_full_match(PinCode, '[0-9]{6}')) AS valid
FROM pq GROUP BY State
