SELECT trim(COLUMNS(*), ' ')
FROM doc_partners
WHERE coalesce(vbeln, posnr, parvw, parnr, kunnr) IS NOT NULL
