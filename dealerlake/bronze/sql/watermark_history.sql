WITH seen AS (
    SELECT 'sales_order_raw' AS source, * FROM runs_sales_order
    UNION ALL BY NAME SELECT 'billing_raw' AS source, * FROM runs_billing
    UNION ALL BY NAME SELECT 'receivable_raw' AS source, * FROM runs_receivable
    UNION ALL BY NAME SELECT 'change_log' AS source, * FROM runs_change_log
), every_run AS (
    SELECT unnest(['sales_order_raw', 'billing_raw', 'receivable_raw', 'change_log']) AS source, run_no
    FROM sample_runs
)
SELECT source, run_no, max(mark_before) AS mark_before, max(mark_after) AS mark_after,
    count(*) FILTER (taken) AS rows_taken, count(*) FILTER (NOT ever_taken) AS rows_missed
FROM every_run LEFT JOIN seen USING (source, run_no)
GROUP BY source, run_no
