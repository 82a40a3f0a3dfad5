SELECT vbeln AS order_id, posnr AS order_item, auart AS order_type, vkorg AS sales_org, vtweg AS dist_channel,
    spart AS division, kunnr AS customer_id, matnr AS material_id, arktx AS description, kwmeng AS quantity,
    vrkme AS sales_unit, netwr AS net_value, waerk AS currency, audat AS order_date,
    abgru AS rejection_reason, werks AS plant, parnr AS seller_id,
    CASE
        WHEN abgru <> '' THEN '2'
        WHEN EXISTS (
            SELECT 1 FROM typed_doc_flow f WHERE f.vbtyp_n = 'M' AND f.vbelv = o.vbeln AND f.posnv = o.posnr
        ) THEN '1'
        ELSE '0'
    END AS status,
    erdat AS created_date, TIMESTAMP '2025-06-30 06:00:00' AS _loaded_at
FROM current_sales_order o
