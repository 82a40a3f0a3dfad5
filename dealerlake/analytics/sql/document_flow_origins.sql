WITH RECURSIVE links AS (
    SELECT DISTINCT vbelv, posnv, vbeln, posnn FROM typed_doc_flow
    WHERE vbelv <> '' AND vbeln <> '' AND (vbelv <> vbeln OR posnv <> posnn)
), nodes(document_id, item_id) AS (
    SELECT vbelv, posnv FROM links UNION SELECT vbeln, posnn FROM links
), reached(document_id, item_id, origin_document, origin_item, hops) USING KEY (document_id, item_id) AS (
    SELECT document_id, item_id, document_id, item_id, 0
    FROM nodes ANTI JOIN links ON vbeln = document_id AND posnn = item_id
    UNION ALL
    SELECT vbeln, posnn, r.origin_document, r.origin_item, r.hops + 1
    FROM reached r
    JOIN links ON vbelv = r.document_id AND posnv = r.item_id
    ANTI JOIN recurring.reached seen ON seen.document_id = vbeln AND seen.item_id = posnn
    QUALIFY row_number() OVER (
        PARTITION BY vbeln, posnn
        ORDER BY length(r.origin_document), r.origin_document, length(r.origin_item), r.origin_item
    ) = 1
)
SELECT * FROM nodes LEFT JOIN reached USING (document_id, item_id)
