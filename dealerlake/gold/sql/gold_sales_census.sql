WITH machines AS (
    SELECT * FROM silver_equipment
    WHERE batch <> ''
    QUALIFY row_number() OVER (PARTITION BY batch, plant ORDER BY length(equipment_id), equipment_id) = 1
)
SELECT 'DEALER01' AS dealerCode, billing_id AS billingDocument, billing_item AS billingItem,
    coalesce(strftime(billing_date, '%d-%m-%Y 00:00:00'), '') AS billingDate, customer_id AS customerNumber,
    c.name AS customerName, b.material_id AS materialNumber, item_description AS materialDescription,
    coalesce(round(billed_qty, 2)::VARCHAR, '') AS quantity, coalesce(net_value_item::VARCHAR, '') AS netValue,
    currency, b.plant, coalesce(serial_number, '') AS chassi, coalesce(model_name, '') AS model,
    coalesce(vehicle_state, '') AS vehicleState, seller_id AS sellerCode, invoice_type AS invoiceType,
    is_machine::VARCHAR AS isMachinery
FROM silver_billing b
JOIN silver_customer c USING (customer_id)
JOIN known_materials m USING (material_id)
LEFT JOIN machines e ON e.batch = if(m.is_machine, b.batch, NULL) AND e.plant = b.plant
WHERE NOT is_cancelled AND brand = 'ACME'
