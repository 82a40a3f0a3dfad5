WITH machines AS (
    SELECT * FROM current_equipment
    WHERE charge <> ''
    QUALIFY row_number() OVER (PARTITION BY charge, swerk ORDER BY length(equnr), equnr) = 1
)
SELECT vbeln AS billing_id, posnr AS billing_item, brand, material_id, charg AS batch, werks AS plant,
    equnr AS equipment_id,
    CASE
        WHEN charg = '' THEN 'NO_BATCH'
        WHEN equnr IS NOT NULL THEN 'NO_SERIAL_NUMBER'
        WHEN charg IN (SELECT charge FROM machines) THEN 'OTHER_PLANT'
        ELSE 'NO_EQUIPMENT'
    END AS reason
FROM current_billing b
JOIN known_materials ON material_id = b.matnr
LEFT JOIN machines ON charge = charg AND swerk = werks
WHERE is_machine AND NOT fksto AND coalesce(sernr, '') = ''
