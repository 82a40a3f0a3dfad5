SELECT DISTINCT * EXCLUDE (extracted_at),
    TIMESTAMP '2025-06-30 06:00:00' AS _loaded_at, 'billing_raw' AS _source
FROM billing_raw
WHERE seq IN (SELECT seq FROM loaded_billing WHERE run_no = 3)
