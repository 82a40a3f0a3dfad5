WITH items AS (
    SELECT brand, charg,
        charg <> '' AND EXISTS (SELECT 1 FROM current_equipment WHERE charge = charg AND swerk = werks) AS found,
        charg <> '' AND charg IN (SELECT charge FROM current_equipment) AS stocked
    FROM current_billing JOIN known_materials ON material_id = matnr
    WHERE is_machine AND NOT fksto
)
SELECT if(grouping(brand) = 1, 'ALL', 'BRAND') AS scope, coalesce(brand, '') AS brand,
    count(*) AS machine_items, count(*) FILTER (found) AS matched, count(*) FILTER (charg = '') AS blank_batch,
    count(*) FILTER (stocked AND NOT found) AS other_plant, matched / nullif(machine_items, 0) AS coverage
FROM items GROUP BY ROLLUP (items.brand)
