SELECT equnr AS equipment_id, eqktx AS description, sernr AS serial_number, matnr AS material_id,
    charge AS batch, swerk AS plant, coalesce(m.description, '') AS model_name,
    coalesce((SELECT min(code_value) FROM typed_vehicle_state WHERE code = m.division), '') AS vehicle_state,
    TIMESTAMP '2025-06-30 06:00:00' AS _loaded_at
FROM current_equipment LEFT JOIN known_materials m ON m.material_id = matnr
