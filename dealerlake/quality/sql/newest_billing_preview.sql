SELECT row_number() OVER (ORDER BY billing_date DESC, length(billing_id) DESC, billing_id DESC) AS position,
    billing_id, billing_date, billing_type, division, is_cancelled, sd_doc_category, billing_status
FROM billing_headers
WHERE sales_org = '1000' AND billing_date >= DATE '2024-01-01'
QUALIFY position <= 10
