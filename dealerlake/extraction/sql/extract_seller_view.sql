SELECT DISTINCT parnr AS seller_id FROM typed_doc_partners WHERE parvw = 'VE'
