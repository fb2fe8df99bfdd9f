-- Silver returns as defined by the silver prelude.
, silver_returns_out AS (SELECT * FROM silver_returns)
SELECT * FROM silver_returns_out
