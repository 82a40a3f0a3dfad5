WITH ledger AS (
    SELECT vbeln AS billing_id, sum(coalesce(dmbtr, 0))::DECIMAL(28,2) AS ledger_amount, count(*) AS lines
    FROM current_receivable WHERE vbeln <> '' GROUP BY ALL
)
SELECT billing_id,
    CASE
        WHEN lines IS NULL AND billing_status = 'C' THEN 'NO_RECEIVABLE'
        WHEN b.billing_id IS NULL THEN 'NO_BILLING'
        WHEN lines > 0 AND (net_value_header IS NULL OR abs(net_value_header) <> abs(ledger_amount))
            THEN 'AMOUNT_DIFFERS'
    END AS finding,
    net_value_header AS billing_net, ledger_amount, coalesce(lines, 0) AS ledger_lines
FROM billing_headers b FULL JOIN ledger USING (billing_id)
WHERE finding IS NOT NULL
