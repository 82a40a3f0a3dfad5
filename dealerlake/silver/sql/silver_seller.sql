SELECT seller_id, seller_name AS name, document, regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
    lower(email) AS email, erdat AS created_date, TIMESTAMP '2025-06-30 06:00:00' AS _loaded_at
FROM current_seller
