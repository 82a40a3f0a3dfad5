SELECT DISTINCT * EXCLUDE (extracted_at),
    TIMESTAMP '2025-06-30 06:00:00' AS _loaded_at, 'sales_order_raw' AS _source
FROM sales_order_raw
WHERE seq IN (SELECT seq FROM loaded_sales_order WHERE run_no = 3)
