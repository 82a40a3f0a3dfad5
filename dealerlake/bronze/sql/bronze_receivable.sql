SELECT DISTINCT * EXCLUDE (extracted_at),
    TIMESTAMP '2025-06-30 06:00:00' AS _loaded_at, 'receivable_raw' AS _source
FROM receivable_raw
WHERE seq IN (SELECT seq FROM loaded_receivable WHERE run_no = 3)
