SELECT vbeln AS billing_id, posnr AS billing_item, netwr_i AS net_value, fkimg AS billed_qty,
    mwsbp AS tax_amount, if(netwr_i < 0, 'NEGATIVE', 'POSITIVE') AS sign_check,
    seq IN (SELECT seq FROM billing_raw WHERE trim(netwr_i, ' ') LIKE '%-') AS trailing_minus
FROM current_billing
WHERE vbeln IN (SELECT billing_id FROM billing_headers WHERE sd_doc_category = 'O' AND sales_org = '1000')
