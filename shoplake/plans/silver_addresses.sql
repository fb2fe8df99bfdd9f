-- Silver addresses as defined by the silver prelude.
, silver_addresses_out AS (SELECT * FROM silver_addresses)
SELECT * FROM silver_addresses_out
