SELECT if(augbl = '', 'OPEN', 'CLEARED') AS item_type,
    row_number() OVER (
        PARTITION BY augbl = '' ORDER BY budat DESC, length(kunnr), kunnr, belnr, gjahr, buzei
    ) AS position,
    kunnr AS customer_id, belnr AS doc_number, gjahr AS fiscal_year, buzei AS line_item, budat AS posting_date,
    dmbtr AS amount, shkzg AS debit_credit, waers AS currency
FROM current_receivable
WHERE bukrs = '1000' AND budat >= DATE '2024-01-01'
