WITH counts(table_name, row_count) AS (
    SELECT 'bronze_customer', count(*) FROM bronze_customer
    UNION ALL SELECT 'bronze_seller', count(*) FROM bronze_seller
    UNION ALL SELECT 'bronze_material', count(*) FROM bronze_material
    UNION ALL SELECT 'bronze_equipment', count(*) FROM bronze_equipment
    UNION ALL SELECT 'silver_customer', count(*) FROM silver_customer
    UNION ALL SELECT 'silver_seller', count(*) FROM silver_seller
    UNION ALL SELECT 'silver_material', count(*) FROM silver_material
    UNION ALL SELECT 'silver_equipment', count(*) FROM silver_equipment
    UNION ALL SELECT 'gold_customer', count(*) FROM gold_customer
    UNION ALL SELECT 'gold_property', count(*) FROM gold_property
    UNION ALL SELECT 'gold_item', count(*) FROM gold_item
    UNION ALL SELECT 'gold_seller', count(*) FROM gold_seller
)
SELECT table_name, split_part(table_name, '_', 1) AS layer, row_count FROM counts
