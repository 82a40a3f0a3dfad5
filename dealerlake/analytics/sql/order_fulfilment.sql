WITH invoiced AS (
    SELECT aubel, aupos, sum(fkimg) FILTER (NOT fksto) AS quantity
    FROM current_billing WHERE vbtyp = 'M' GROUP BY ALL
)
SELECT vbeln AS order_id, posnr AS order_item, kwmeng AS ordered_qty,
    coalesce(quantity, 0)::DECIMAL(28,3) AS billed_qty,
    CASE WHEN abgru <> '' THEN 0 WHEN kwmeng IS NOT NULL THEN greatest(kwmeng - billed_qty, 0) END::DECIMAL(28,3)
        AS open_qty,
    aubel IS NOT NULL AS has_billing,
    CASE WHEN abgru <> '' THEN '2' WHEN has_billing THEN '1' ELSE '0' END AS status
FROM current_sales_order LEFT JOIN invoiced ON aubel = vbeln AND aupos = posnr
