WITH checked AS (
    SELECT *,
        CASE
            WHEN field_name = 'billingDate' OR field_name LIKE '%At'
                THEN regexp_full_match(field_value, '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d')
            WHEN field_name IN ('quantity', 'itemQuantity') OR field_name LIKE '%Value'
                THEN regexp_full_match(field_value, '-?\d+\.\d\d')
        END AS well_formed
    FROM feed_values
)
SELECT feed, field_name, count(*) FILTER (is_record) AS records, records - count(field_value) AS null_values,
    count(*) FILTER (field_value = '') AS empty_values,
    count(*) FILTER (field_value <> '' AND NOT well_formed) AS malformed_values,
    null_values + malformed_values = 0 AS passed
FROM checked GROUP BY feed, field_name
