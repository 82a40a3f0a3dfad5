SELECT vbeln AS billing_id, count(*) AS count FROM current_billing GROUP BY vbeln
