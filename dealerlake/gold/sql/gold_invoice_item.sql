-- DuckDB divides decimals as doubles, so the unit value is rounded in whole numbers.
WITH items AS (
    SELECT *, (net_value_item * 100)::HUGEINT AS cents, nullif((billed_qty * 1000)::HUGEINT, 0) AS mils,
        sign(cents * mils) * ((2000 * abs(cents) + abs(mils)) // (2 * abs(mils))) AS unit_cents
    FROM silver_billing
)
SELECT '11222333-4_' || if(b.plant = '', '1010', b.plant) AS identification,
    billing_id || '_' || billing_item AS id, billing_id AS number, '1' AS serie,
    coalesce(strftime(billing_date, '%d-%m-%Y 00:00:00'), '') AS issuedAt, sales_order_ref AS orderId,
    invoice_type AS type, customer_id AS clientId, coalesce(tax_id, '') AS clientDocument,
    if(invoice_type = '0', ltrim(cancelled_billing, '0'), '') AS parentInvoiceId,
    ltrim(cancelled_billing, '0') AS parentInvoice, material_id AS itemId, item_description AS itemDescription,
    material_id AS itemSku, sales_unit AS itemMeasureUnit,
    coalesce(round(billed_qty, 2)::VARCHAR, '') AS itemQuantity,
    coalesce((unit_cents::DECIMAL(30,0) * 0.01)::VARCHAR, '') AS itemUnitValue,
    coalesce(net_value_item::VARCHAR, '') AS itemTotalValue, seller_id AS sellerIdentification,
    coalesce(m.item_category, '') AS category, invoice_status AS status, invoice_status AS statusId,
    coalesce(strftime(b.created_date, '%d-%m-%Y 00:00:00'), '') AS createdAt, '30-06-2025 06:00:00' AS updatedAt
FROM items b LEFT JOIN silver_customer USING (customer_id) LEFT JOIN known_materials m USING (material_id)
