SELECT DISTINCT * EXCLUDE (extracted_at),
    TIMESTAMP '2025-06-30 06:00:00' AS _loaded_at, 'change_log' AS _source
FROM change_log
WHERE seq IN (SELECT seq FROM loaded_change_log WHERE run_no = 3)
