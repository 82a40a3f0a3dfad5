WITH counted(check_name, key_1, key_2, key_3, candidates) AS (
    SELECT 'equipment_batch', charge, swerk, '', count(*) FROM current_equipment WHERE charge <> '' GROUP BY ALL
    UNION ALL SELECT 'receivable_id', belnr, gjahr, buzei, count(*) FROM current_receivable GROUP BY ALL
    UNION ALL SELECT 'document_seller', vbeln, '', '', sellers FROM document_sellers
)
SELECT * FROM counted WHERE candidates > 1
