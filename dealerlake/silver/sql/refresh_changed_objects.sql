WITH objects(class, id) AS (
    SELECT 'DEBI', customer_number FROM current_customer
    UNION ALL SELECT 'MATERIAL', matnr FROM current_material WHERE spras = 'S'
    UNION ALL SELECT 'VERKBELEG', vbeln FROM current_sales_order
    UNION ALL SELECT 'FAKTBELEG', vbeln FROM current_billing
    UNION ALL SELECT 'EQUI', equnr FROM current_equipment
), changed AS (
    SELECT objectclas AS object_class, objectid AS object_id, count(DISTINCT changenr) AS changes,
        max(udate) AS last_change
    FROM current_change_log
    WHERE udate >= DATE '2025-01-01' AND objectclas IN ('DEBI', 'MATERIAL', 'VERKBELEG', 'FAKTBELEG', 'EQUI')
    GROUP BY ALL
)
SELECT changed.*, count(id) AS source_rows, if(count(id) = 0, 'DELETE', 'UPSERT') AS action
FROM changed LEFT JOIN objects ON class = object_class AND id = object_id
GROUP BY ALL
