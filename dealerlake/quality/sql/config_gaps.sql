WITH gaps(config_name, code) AS (
    SELECT 'plant', werks FROM current_billing ANTI JOIN typed_plant ON code = werks
    UNION ALL
    SELECT 'vehicle_state', division
    FROM current_billing JOIN known_materials ON material_id = matnr ANTI JOIN typed_vehicle_state ON code = division
    WHERE is_machine
)
SELECT *, count(*) AS billing_items FROM gaps WHERE code <> '' GROUP BY ALL
