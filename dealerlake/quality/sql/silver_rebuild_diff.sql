WITH expected AS (
    SELECT billing_id, billing_item, billing_date, billing_status, is_cancelled, net_value_item
    FROM silver_billing
), actual AS (
    SELECT vbeln, posnr, fkdat, rfbsk, fksto, netwr_i FROM loaded_billing WHERE run_no = 3 AND change_mode <> 'D'
)
SELECT 'MISSING' AS side, * FROM (FROM expected EXCEPT ALL FROM actual)
UNION ALL
SELECT 'UNEXPECTED', * FROM (FROM actual EXCEPT ALL FROM expected)
