SELECT date_trunc('month', fkdat)::DATE AS billing_month, coalesce(brand, '') AS brand,
    coalesce(item_category, '') AS item_category, waerk AS currency, count(*) AS item_count,
    count(DISTINCT kunag) FILTER (kunag <> '') AS customers,
    coalesce(sum(netwr_i) FILTER (vbtyp NOT IN ('O', 'N')), 0)::DECIMAL(28,2) AS gross,
    coalesce(sum(abs(netwr_i)) FILTER (vbtyp IN ('O', 'N')), 0)::DECIMAL(28,2) AS credits,
    (gross - credits)::DECIMAL(28,2) AS net
FROM current_billing LEFT JOIN known_materials ON material_id = matnr
WHERE NOT fksto AND sfakn = '' AND fkdat IS NOT NULL
GROUP BY 1, 2, 3, 4
