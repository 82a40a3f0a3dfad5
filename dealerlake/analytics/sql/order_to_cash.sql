WITH headers AS (
    SELECT vbeln AS order_id, first(audat ORDER BY length(posnr), posnr) AS order_date
    FROM current_sales_order GROUP BY vbeln
), billed AS (
    SELECT aubel AS order_id, vbeln, min(fkdat) AS billed_on
    FROM current_billing WHERE vbtyp = 'M' AND NOT fksto GROUP BY ALL
)
SELECT order_id, order_date, count(DISTINCT billed.vbeln) AS invoices, min(billed_on) AS first_billed,
    count(belnr) AS ledger_lines, count(*) FILTER (augbl = '') AS open_lines,
    if(count(*) = count(nullif(augbl, '')), max(augdt), NULL) AS paid_date,
    (first_billed - order_date)::INT AS days_to_bill, (paid_date - order_date)::INT AS days_to_cash
FROM headers LEFT JOIN billed USING (order_id) LEFT JOIN current_receivable USING (vbeln)
GROUP BY order_id, order_date
