SELECT '11222333-4_1010' AS identification, concat_ws('_', doc_number, fiscal_year, line_item) AS id,
    doc_number AS titlenumber, customer_id AS clientId, coalesce(name, '') AS supplierName,
    coalesce(strftime(document_date, '%d-%m-%Y 00:00:00'), '') AS issuedAt, doc_number AS number,
    fiscal_year AS serie, coalesce(strftime(due_date, '%d-%m-%Y 00:00:00'), '') AS originalDueAt,
    originalDueAt AS extendedDueAt, coalesce(amount::VARCHAR, '') AS netValue, status,
    coalesce(strftime(if(is_cleared, clearing_date, NULL), '%d-%m-%Y 00:00:00'), '') AS paidAt, '' AS sellers,
    coalesce(strftime(posting_date, '%d-%m-%Y 00:00:00'), '') AS createdAt, '30-06-2025 06:00:00' AS updatedAt
FROM silver_receivable LEFT JOIN silver_customer USING (customer_id)
