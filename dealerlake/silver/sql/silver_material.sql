WITH winners AS (
    SELECT *, bool_or(rule_type = 'PART') OVER of_brand AS is_part,
        bool_or(rule_type = 'MACHINE') OVER of_brand AS is_machine
    FROM matching_rule_sets
    WINDOW of_brand AS (PARTITION BY seq, brand)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY rule_type = 'PART', brand) = 1
)
SELECT matnr AS material_id, werks AS plant, maktx AS description, mtart AS material_type,
    matkl AS material_group, spart AS division, meins AS base_uom, mfrnr AS manufacturer,
    coalesce(brand, 'OTHER') AS brand, coalesce(item_category, 'OTHER') AS item_category,
    coalesce(is_part, false) AS is_part, coalesce(is_machine, false) AS is_machine, ersda AS created_date,
    TIMESTAMP '2025-06-30 06:00:00' AS _loaded_at
FROM current_material LEFT JOIN winners USING (seq)
WHERE spras = 'S'
