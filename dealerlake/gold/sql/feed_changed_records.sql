WITH earlier AS (
    SELECT '11222333-4_' || if(werks = '', '1010', werks) AS identification, vbeln AS id, kunag AS clientId,
        coalesce(tax_id, '') AS clientDocument, coalesce(strftime(fkdat, '%d-%m-%Y 00:00:00'), '') AS issuedAt,
        if(vbtyp IN ('O', 'N'), '0', '1') AS type,
        CASE WHEN fksto OR sfakn <> '' THEN '0' WHEN rfbsk IN ('C', '') THEN '2' ELSE '1' END AS status,
        aubel AS orderId, coalesce(strftime(erdat, '%d-%m-%Y 00:00:00'), '') AS createdAt
    FROM previous_billing LEFT JOIN silver_customer ON customer_id = kunag
    QUALIFY row_number() OVER (PARTITION BY vbeln ORDER BY length(posnr), posnr) = 1
)
SELECT id, CASE WHEN o.id IS NULL THEN 'NEW' WHEN n.id IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
    concat_ws(',',
        if(o.clientDocument <> n.clientDocument, 'clientDocument', NULL),
        if(o.clientId <> n.clientId, 'clientId', NULL),
        if(o.createdAt <> n.createdAt, 'createdAt', NULL),
        if(o.identification <> n.identification, 'identification', NULL),
        if(o.issuedAt <> n.issuedAt, 'issuedAt', NULL),
        if(o.orderId <> n.orderId, 'orderId', NULL),
        if(o.status <> n.status, 'status,statusId', NULL),
        if(o.type <> n.type, 'type', NULL)
    ) AS changed_fields,
    o.status AS old_status, n.status AS new_status
FROM earlier o FULL JOIN gold_invoice n USING (id)
WHERE change <> 'CHANGED' OR changed_fields <> ''
