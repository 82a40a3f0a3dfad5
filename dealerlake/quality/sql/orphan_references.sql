WITH orphans(table_name, column_name, missing_id) AS (
    SELECT 'sales_order_raw', 'kunnr', kunnr
    FROM current_sales_order ANTI JOIN current_customer ON kunnr = customer_number
    UNION ALL SELECT 'billing_raw', 'kunag', kunag
    FROM current_billing ANTI JOIN current_customer ON kunag = customer_number
    UNION ALL SELECT 'billing_raw', 'kunrg', kunrg
    FROM current_billing ANTI JOIN current_customer ON kunrg = customer_number
    UNION ALL SELECT 'receivable_raw', 'kunnr', kunnr
    FROM current_receivable ANTI JOIN current_customer ON kunnr = customer_number
    UNION ALL SELECT 'sales_order_raw', 'matnr', matnr
    FROM current_sales_order ANTI JOIN known_materials ON matnr = material_id
    UNION ALL SELECT 'billing_raw', 'matnr', matnr
    FROM current_billing ANTI JOIN known_materials ON matnr = material_id
    UNION ALL SELECT 'equipment_raw', 'matnr', matnr
    FROM current_equipment ANTI JOIN known_materials ON matnr = material_id
    UNION ALL SELECT 'sales_order_raw', 'parnr', parnr
    FROM current_sales_order ANTI JOIN current_seller ON parnr = seller_id
    UNION ALL SELECT 'billing_raw', 'parnr', parnr
    FROM current_billing ANTI JOIN current_seller ON parnr = seller_id
    UNION ALL SELECT 'billing_raw', 'aubel', aubel
    FROM current_billing ANTI JOIN current_sales_order o ON aubel = o.vbeln
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_id <> '' GROUP BY ALL
