SELECT order_id, order_item, status,
    (SELECT min(erdat) FROM typed_doc_flow WHERE vbtyp_n = 'M' AND vbelv = order_id AND posnv = order_item)
        AS first_billed
FROM silver_sales_order
