WITH fields AS (
    SELECT feed, field_name, count(*) FILTER (is_record) AS records,
        count(*) FILTER (field_value = '') AS empty_values, sum(length(field_value)) AS characters
    FROM feed_values GROUP BY ALL
)
SELECT feed, max(records) AS records, sum(empty_values)::BIGINT AS empty_fields,
    coalesce(sum(characters), 0)::BIGINT AS total_chars
FROM fields GROUP BY feed
