SELECT *, TIMESTAMP '2025-06-30 06:00:00' AS _loaded_at, 'customer_raw' AS _source
FROM customer_raw
