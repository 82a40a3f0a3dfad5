-- The demand that parts_demand_forecast learns from and is measured against.
SELECT material_id, date_trunc('month', fkdat)::DATE AS demand_month, sum(fkimg)::DOUBLE AS demand
FROM current_billing JOIN known_materials ON material_id = matnr
WHERE brand = 'ACME' AND item_category = 'PARTS' AND vbtyp = 'M' AND NOT fksto AND fkimg > 0
    AND fkdat IS NOT NULL
GROUP BY ALL
