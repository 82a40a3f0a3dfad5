SELECT '11222333-4_1010' AS identification, customer_id AS id,
    coalesce(strftime(created_date, '%d-%m-%Y 00:00:00'), '') AS createdAt, '30-06-2025 06:00:00' AS updatedAt,
    name AS companyName, tax_id AS clientIdentification, phone AS phones, email
FROM silver_customer
