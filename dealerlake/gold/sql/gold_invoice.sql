SELECT '11222333-4_' || if(plant = '', '1010', plant) AS identification, billing_id AS id,
    customer_id AS clientId, coalesce(tax_id, '') AS clientDocument, billing_id AS number, '1' AS serie,
    coalesce(strftime(billing_date, '%d-%m-%Y 00:00:00'), '') AS issuedAt, invoice_type AS type,
    invoice_status AS status, invoice_status AS statusId, sales_order_ref AS orderId,
    coalesce(strftime(b.created_date, '%d-%m-%Y 00:00:00'), '') AS createdAt, '30-06-2025 06:00:00' AS updatedAt
FROM billing_headers b LEFT JOIN silver_customer USING (customer_id)
