WITH earlier AS (
    SELECT * FROM keyed_receivable
    WHERE extracted_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY bukrs, kunnr, belnr, gjahr, buzei ORDER BY seq DESC) = 1
        AND change_mode <> 'D'
), touched AS (
    SELECT DISTINCT bukrs, kunnr, belnr, gjahr, buzei
    FROM keyed_receivable
    WHERE extracted_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT bukrs AS company_code, kunnr AS customer_id, belnr AS doc_number, gjahr AS fiscal_year,
    buzei AS line_item,
    CASE
        WHEN o.seq IS NULL AND n.seq IS NOT NULL THEN 'INSERTED'
        WHEN o.seq IS NOT NULL AND n.seq IS NULL THEN 'DELETED'
        WHEN o.seq <> n.seq THEN 'UPDATED'
        ELSE 'IGNORED'
    END AS action,
    o.seq AS old_seq, n.seq AS new_seq, o.augbl <> '' AS was_cleared, n.augbl <> '' AS is_cleared
FROM touched
LEFT JOIN earlier o USING (bukrs, kunnr, belnr, gjahr, buzei)
LEFT JOIN current_receivable n USING (bukrs, kunnr, belnr, gjahr, buzei)
