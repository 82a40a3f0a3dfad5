SELECT seller_id AS identification, seller_id AS id, document, name AS companyName, phone AS phones, email,
    coalesce(strftime(created_date, '%d-%m-%Y 00:00:00'), '') AS createdAt, '30-06-2025 06:00:00' AS updatedAt
FROM silver_seller
