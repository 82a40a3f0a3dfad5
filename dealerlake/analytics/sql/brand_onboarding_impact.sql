WITH materials AS (
    SELECT seq, matnr FROM current_material
    WHERE spras = 'S'
    QUALIFY row_number() OVER (PARTITION BY matnr ORDER BY werks) = 1
), old_winners AS (
    SELECT * FROM matching_rule_sets
    WHERE brand = 'ACME'
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY rule_type = 'PART') = 1
), billed AS (
    SELECT matnr, count(*) AS items FROM current_billing WHERE NOT fksto GROUP BY matnr
)
SELECT coalesce(o.brand, 'OTHER') AS old_brand, coalesce(o.item_category, 'OTHER') AS old_category,
    n.brand AS new_brand, n.item_category AS new_category, count(*) AS materials,
    coalesce(sum(items), 0)::BIGINT AS billing_items
FROM materials
JOIN known_materials n ON material_id = matnr
LEFT JOIN old_winners o USING (seq)
LEFT JOIN billed USING (matnr)
GROUP BY ALL
