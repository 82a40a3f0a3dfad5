SELECT
    CASE
        WHEN fksto THEN 'CANCELLED'
        WHEN customer_number IS NULL THEN 'NO_CUSTOMER'
        WHEN material_id IS NULL THEN 'NO_MATERIAL'
        WHEN brand <> 'ACME' THEN 'OTHER_BRAND'
        ELSE 'INCLUDED'
    END AS outcome,
    waerk AS currency, count(*) AS item_count, sum(coalesce(netwr_i, 0))::DECIMAL(28,2) AS net_value
FROM current_billing
LEFT JOIN current_customer ON customer_number = kunag
LEFT JOIN known_materials ON material_id = matnr
GROUP BY ALL
