WITH versions AS (
    SELECT *, extracted_at = min(extracted_at) OVER () AS is_snapshot FROM keyed_sales_order
), history AS (
    SELECT vbeln, posnr, bool_or(is_snapshot) AS in_snapshot,
        count(DISTINCT seq) FILTER (NOT is_snapshot) AS deltas
    FROM versions GROUP BY ALL
)
SELECT vbeln AS order_id, posnr AS order_item, seq, kwmeng AS quantity, netwr AS net_value,
    abgru AS rejection_reason, in_snapshot, deltas
FROM current_sales_order JOIN history USING (vbeln, posnr)
