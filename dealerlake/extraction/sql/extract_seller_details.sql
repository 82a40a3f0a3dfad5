SELECT DISTINCT parnr AS seller_id, kunnr AS account_id, stcd1 AS document, name1 AS seller_name,
    tel_number AS phone, '' AS email, erdat AS created_date
FROM typed_doc_partners JOIN current_customer ON customer_number = kunnr
WHERE parvw = 'VE'
