-- Each current material row, by its seq, with every rule set that matches it.
WITH rule_sets AS (
    SELECT brand, rule_type, count(DISTINCT rule_field) AS fields, min(item_category) AS item_category
    FROM typed_brand_rules
    WHERE brand <> '' AND rule_type IN ('MACHINE', 'PART')
    GROUP BY ALL
), field_values AS (
    SELECT seq, unnest(['mtart', 'matkl', 'spart', 'meins', 'mfrnr']) AS rule_field,
        unnest([mtart, matkl, spart, meins, mfrnr]) AS field_value
    FROM current_material
), satisfied AS (
    SELECT seq, brand, rule_type, count(DISTINCT rule_field) AS fields
    FROM field_values JOIN typed_brand_rules USING (rule_field)
    WHERE rule_operator IN ('EQ', 'IN') AND field_value = rule_value
        OR rule_operator = 'LIKE' AND field_value LIKE rule_value
    GROUP BY ALL
)
SELECT seq, brand, rule_type, item_category
FROM satisfied JOIN rule_sets USING (brand, rule_type, fields)
