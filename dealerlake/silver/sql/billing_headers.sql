-- Each billing document's lowest-numbered item.
SELECT * FROM silver_billing
QUALIFY row_number() OVER (PARTITION BY billing_id ORDER BY length(billing_item), billing_item) = 1
