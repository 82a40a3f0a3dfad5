WITH items AS (
    SELECT vbeln AS billing_id, coalesce(sum(netwr_i), 0)::DECIMAL(28,2) AS items_net, count(*) AS item_count,
        count(*) - count(netwr_i) AS unreadable_items
    FROM current_billing GROUP BY ALL
)
SELECT billing_id, currency, net_value_header AS header_net, items_net,
    (net_value_header - items_net)::DECIMAL(28,2) AS difference, item_count, unreadable_items
FROM billing_headers JOIN items USING (billing_id)
WHERE difference IS NULL OR difference <> 0 OR unreadable_items > 0
