SELECT g.* EXCLUDE (createdAt, updatedAt) REPLACE (
        billing_id || '_' || repeat('0', 6 - length(billing_item)) || billing_item AS id,
        left(issuedAt, 10) AS issuedAt,
        coalesce(regexp_replace(billed_qty::VARCHAR, '\.000$|0{1,2}$', ''), '') AS itemQuantity,
        ['Cancelada', 'Pendente', 'Concluída'][statusId::INT + 1] AS status
    ),
    '' AS itemCfop, createdAt, updatedAt
FROM gold_invoice_item g JOIN silver_billing ON g.number = billing_id AND g.id = billing_id || '_' || billing_item
