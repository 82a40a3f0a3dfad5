WITH RECURSIVE contacts(customer_id, contact) AS (
    SELECT customer_id, 'tax ' || tax_id FROM silver_customer WHERE tax_id <> ''
    UNION ALL SELECT customer_id, 'phone ' || phone FROM silver_customer WHERE length(phone) >= 7
    UNION ALL SELECT customer_id, 'email ' || email FROM silver_customer WHERE email LIKE '%@%'
), connected(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM silver_customer
    UNION
    SELECT connected.customer_id, theirs.customer_id
    FROM connected
    JOIN contacts ours ON ours.customer_id = other_id
    JOIN contacts theirs USING (contact)
)
SELECT customer_id, first(other_id ORDER BY length(other_id), other_id) AS group_id, count(*) AS group_size
FROM connected GROUP BY customer_id
