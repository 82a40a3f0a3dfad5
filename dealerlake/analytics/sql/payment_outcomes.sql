-- The lines that late_payment_risk learns from or scores, with whether each turned out late.
SELECT bukrs AS company_code, kunnr AS customer_id, belnr AS doc_number, gjahr AS fiscal_year,
    buzei AS line_item, budat AS posting_date, zfbdt AS due_date,
    NOT coalesce(augbl <> '' AND augdt <= zfbdt, false) AS is_late
FROM current_receivable
WHERE shkzg = 'S' AND budat IS NOT NULL AND zfbdt IS NOT NULL
