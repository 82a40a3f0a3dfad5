SELECT billing_status, count(*) AS documents,
    row_number() OVER (ORDER BY count(*) DESC, billing_status) AS position
FROM billing_headers
WHERE sales_org = '1000' AND billing_date >= DATE '2023-01-01'
GROUP BY billing_status
