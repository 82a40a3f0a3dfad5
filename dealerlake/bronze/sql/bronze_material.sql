SELECT *, TIMESTAMP '2025-06-30 06:00:00' AS _loaded_at, 'material_raw' AS _source
FROM material_raw
WHERE trim(spras, ' ') = 'S'
