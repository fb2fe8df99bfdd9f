-- Silver payments as defined by the silver prelude.
, silver_payments_out AS (SELECT * FROM silver_payments)
SELECT * FROM silver_payments_out
