SELECT vbelv AS order_id,
    row_number() OVER (
        PARTITION BY vbelv
        ORDER BY min(erdat) NULLS LAST, length(vbeln), vbeln, length(posnn), posnn, length(posnv), posnv
    ) AS position,
    posnv AS order_item, vbeln AS billing_id, posnn AS billing_item, min(erdat) AS created_date
FROM typed_doc_flow
WHERE vbtyp_n = 'M' AND vbelv IN (SELECT vbeln FROM current_sales_order)
GROUP BY vbelv, posnv, vbeln, posnn
