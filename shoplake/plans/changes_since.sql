-- Landing order rows committed at or after the bronze cut-off.
SELECT * FROM shop_orders WHERE _commit_timestamp >= TIMESTAMPTZ '2024-07-17 19:30:00+00'
