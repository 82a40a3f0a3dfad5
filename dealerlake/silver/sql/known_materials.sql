-- Each material once, as its least plant has it.
SELECT * FROM silver_material
QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY plant) = 1
