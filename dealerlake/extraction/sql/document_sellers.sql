-- Each document's least seller, and how many it has.
SELECT vbeln, first(parnr ORDER BY length(parnr), parnr) AS seller_id, count(DISTINCT parnr) AS sellers
FROM typed_doc_partners
WHERE parvw = 'VE' AND posnr = '000000' AND vbeln <> '' AND parnr <> ''
GROUP BY vbeln
