WITH fits(scenario, id) AS (
    SELECT if(loevm, 'deleted_customer', 'active_customer'), customer_number FROM current_customer
    UNION ALL SELECT 'machine', material_id FROM known_materials WHERE brand = 'ACME' AND is_machine
    UNION ALL SELECT 'part', material_id FROM known_materials WHERE brand = 'ACME' AND is_part
    UNION ALL SELECT if(charg = '', 'parts_invoice', 'machine_invoice'), vbeln
        FROM current_billing WHERE vbtyp = 'M' AND NOT fksto
    UNION ALL SELECT 'cancelled_invoice', vbeln FROM current_billing WHERE fksto
    UNION ALL SELECT 'credit_memo', vbeln FROM current_billing WHERE vbtyp = 'O'
    UNION ALL SELECT 'equipment_with_vin', equnr FROM current_equipment WHERE sernr <> ''
    UNION ALL SELECT 'overdue_receivable', doc_number FROM silver_receivable WHERE is_overdue
    UNION ALL SELECT 'cleared_receivable', doc_number FROM silver_receivable WHERE is_cleared
), scenarios AS (
    SELECT unnest([
        'active_customer', 'deleted_customer', 'machine', 'part', 'machine_invoice', 'parts_invoice',
        'cancelled_invoice', 'credit_memo', 'equipment_with_vin', 'overdue_receivable', 'cleared_receivable'
    ]) AS scenario
)
SELECT scenario, count(id) AS records,
    first(id ORDER BY if(scenario LIKE '%receivable', 0, length(id)), id) AS picked_id
FROM scenarios LEFT JOIN fits USING (scenario)
GROUP BY scenario
