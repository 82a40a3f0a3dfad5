-- DuckDB divides decimals as doubles, so the unit value is rounded in whole numbers.
WITH items AS (
    SELECT *, (net_value * 100)::HUGEINT AS cents, nullif((quantity * 1000)::HUGEINT, 0) AS mils,
        sign(cents * mils) * ((2000 * abs(cents) + abs(mils)) // (2 * abs(mils))) AS unit_cents
    FROM silver_sales_order
)
SELECT '11222333-4_' || if(plant = '', '1010', plant) AS identification, order_id || '_' || order_item AS id,
    order_id AS orderId, coalesce(strftime(order_date, '%d-%m-%Y 00:00:00'), '') AS issuedAt, status,
    coalesce(tax_id, '') AS clientIdentification, material_id AS idItem, material_id AS itemSku,
    description AS itemDescription, sales_unit AS itemMeasureUnit,
    coalesce(round(quantity, 2)::VARCHAR, '') AS quantity,
    coalesce((unit_cents::DECIMAL(30,0) * 0.01)::VARCHAR, '') AS netUnitValue,
    coalesce(net_value::VARCHAR, '') AS totalValue,
    coalesce(strftime(items.created_date, '%d-%m-%Y 00:00:00'), '') AS createdAt,
    '30-06-2025 06:00:00' AS updatedAt
FROM items LEFT JOIN silver_customer USING (customer_id)
