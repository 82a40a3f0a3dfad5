SELECT customer_number AS customer_id, concat_ws(' ', nullif(name1, ''), nullif(name2, '')) AS name,
    regexp_replace(stcd1, '[^0-9]', '', 'g') AS tax_id, street, city, region, postal_code,
    coalesce(nullif(country, ''), 'CL') AS country, regexp_replace(tel_number, '[^0-9]', '', 'g') AS phone,
    lower(email) AS email, loevm AS is_deleted, erdat AS created_date,
    TIMESTAMP '2025-06-30 06:00:00' AS _loaded_at
FROM current_customer
