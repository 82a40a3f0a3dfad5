WITH all_rows(table_name, cells) AS (
    SELECT 'customer_raw', [UNPACK(COLUMNS(*)::VARCHAR)] FROM customer_raw
    UNION ALL SELECT 'seller_raw', [UNPACK(COLUMNS(*)::VARCHAR)] FROM seller_raw
    UNION ALL SELECT 'material_raw', [UNPACK(COLUMNS(*)::VARCHAR)] FROM material_raw
    UNION ALL SELECT 'equipment_raw', [UNPACK(COLUMNS(*)::VARCHAR)] FROM equipment_raw
    UNION ALL SELECT 'sales_order_raw', [UNPACK(COLUMNS(*)::VARCHAR)] FROM sales_order_raw
    UNION ALL SELECT 'billing_raw', [UNPACK(COLUMNS(*)::VARCHAR)] FROM billing_raw
    UNION ALL SELECT 'receivable_raw', [UNPACK(COLUMNS(*)::VARCHAR)] FROM receivable_raw
    UNION ALL SELECT 'change_log', [UNPACK(COLUMNS(*)::VARCHAR)] FROM change_log
    UNION ALL SELECT 'doc_flow', [UNPACK(COLUMNS(*)::VARCHAR)] FROM doc_flow
    UNION ALL SELECT 'doc_partners', [UNPACK(COLUMNS(*)::VARCHAR)] FROM doc_partners
), all_tables AS (
    SELECT unnest([
        'customer_raw', 'seller_raw', 'material_raw', 'equipment_raw', 'sales_order_raw', 'billing_raw',
        'receivable_raw', 'change_log', 'doc_flow', 'doc_partners'
    ]) AS table_name
)
SELECT table_name, count(cells) AS rows_read, count(*) FILTER (list_count(cells) > 0) AS rows_cleaned,
    rows_cleaned AS rows_written,
    coalesce(sum(len([cell FOR cell IN cells IF cell <> trim(cell, ' ')])), 0)::BIGINT AS values_trimmed
FROM all_tables LEFT JOIN all_rows USING (table_name)
GROUP BY table_name
