-- The exact figures that approx_brand_buyers estimates.
WITH sales AS (
    SELECT brand, unnest([strftime(fkdat, '%Y-%m'), strftime(fkdat, '%Y'), 'ALL']) AS period, kunag
    FROM current_billing JOIN known_materials ON material_id = matnr
    WHERE vbtyp = 'M' AND NOT fksto AND kunag <> '' AND fkdat IS NOT NULL
)
SELECT brand, period, count(*) AS item_count, count(DISTINCT kunag) AS buyers FROM sales GROUP BY ALL
