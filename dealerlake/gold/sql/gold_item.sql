SELECT '11222333-4_' || if(plant = '', '1010', plant) AS identification, material_id AS id,
    coalesce(strftime(created_date, '%d-%m-%Y 00:00:00'), '') AS createdAt, '30-06-2025 06:00:00' AS updatedAt,
    material_id AS sku, description
FROM silver_material
WHERE brand = 'ACME'
