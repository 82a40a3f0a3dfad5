SELECT DISTINCT code AS plant, description AS plant_name, code_value AS company_code
FROM typed_plant
WHERE code <> '' AND code IN (SELECT werks FROM current_billing)
