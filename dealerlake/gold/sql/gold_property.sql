SELECT identification, id, createdAt, updatedAt, id AS clientId, companyName,
    '11222333-4' AS identificationProperty
FROM gold_customer
