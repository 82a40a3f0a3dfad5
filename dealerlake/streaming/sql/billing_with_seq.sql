SELECT s.*, seq FROM silver_billing s JOIN current_billing ON vbeln = billing_id AND posnr = billing_item
