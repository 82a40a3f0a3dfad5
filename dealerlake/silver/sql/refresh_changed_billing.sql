WITH changed AS (
    SELECT objectid FROM typed_change_log WHERE objectclas = 'FAKTBELEG' AND udate >= DATE '2025-01-01'
), items AS (
    SELECT *, true AS refreshed FROM current_billing WHERE vbeln IN (SELECT * FROM changed)
    UNION ALL
    SELECT *, false FROM previous_billing WHERE vbeln NOT IN (SELECT * FROM changed)
)
SELECT vbeln AS billing_id, posnr AS billing_item, seq, kunag AS customer_id, rfbsk AS billing_status,
    fksto AS is_cancelled, netwr_i AS net_value_item, refreshed
FROM items
