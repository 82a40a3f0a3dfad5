SELECT vbeln AS billing_id, posnr AS billing_item, fkart AS billing_type, fkdat AS billing_date,
    vkorg AS sales_org, vtweg AS dist_channel, spart AS division, kunag AS customer_id, kunrg AS payer_id,
    netwr_h AS net_value_header, waerk AS currency, bukrs AS company_code, vbtyp AS sd_doc_category,
    rfbsk AS billing_status, fksto AS is_cancelled, sfakn AS cancelled_billing, matnr AS material_id,
    arktx AS item_description, fkimg AS billed_qty, vrkme AS sales_unit, netwr_i AS net_value_item,
    mwsbp AS tax_amount, werks AS plant, matkl AS material_group, pstyv AS item_category,
    aubel AS sales_order_ref, aupos AS sales_order_item, charg AS batch, parnr AS seller_id,
    if(vbtyp IN ('O', 'N'), '0', '1') AS invoice_type,
    CASE WHEN fksto OR sfakn <> '' THEN '0' WHEN rfbsk IN ('C', '') THEN '2' ELSE '1' END AS invoice_status,
    erdat AS created_date, TIMESTAMP '2025-06-30 06:00:00' AS _loaded_at
FROM current_billing
