SELECT '11222333-4_' || if(plant = '', '1010', plant) AS identification, order_id AS id,
    coalesce(strftime(o.created_date, '%d-%m-%Y 00:00:00'), '') AS createdAt, '30-06-2025 06:00:00' AS updatedAt,
    coalesce(strftime(order_date, '%d-%m-%Y 00:00:00'), '') AS issuedAt,
    coalesce(max(nullif(o.status, '2')) OVER (PARTITION BY order_id), '2') AS status,
    customer_id AS clientId, coalesce(tax_id, '') AS clientIdentification,
    '11222333-4' AS companyIdentification, seller_id AS sellers
FROM silver_sales_order o LEFT JOIN silver_customer USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY length(order_item), order_item) = 1
