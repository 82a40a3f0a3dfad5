SELECT bukrs AS company_code, kunnr AS customer_id, belnr AS doc_number, gjahr AS fiscal_year,
    buzei AS line_item, budat AS posting_date, bldat AS document_date, zfbdt AS due_date, dmbtr AS amount,
    waers AS currency, augbl AS clearing_doc, augdt AS clearing_date, augbl <> '' AS is_cleared,
    augbl = '' AND coalesce(zfbdt < DATE '2025-06-30', false) AS is_overdue,
    CASE WHEN is_cleared THEN 'Liquidado' WHEN is_overdue THEN 'Atrasado' ELSE 'Aberto' END AS status,
    TIMESTAMP '2025-06-30 06:00:00' AS _loaded_at
FROM current_receivable
