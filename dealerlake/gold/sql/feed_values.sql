-- Every value of every feed, and for each field one row that is not a record, so that empty feeds appear.
WITH marker AS (SELECT false AS is_record), feeds(feed, record) AS (
    SELECT 'gold_customer', to_json(r)
    FROM (SELECT *, true AS is_record FROM gold_customer UNION ALL BY NAME FROM marker) r
    UNION ALL SELECT 'gold_property', to_json(r)
    FROM (SELECT *, true AS is_record FROM gold_property UNION ALL BY NAME FROM marker) r
    UNION ALL SELECT 'gold_item', to_json(r)
    FROM (SELECT *, true AS is_record FROM gold_item UNION ALL BY NAME FROM marker) r
    UNION ALL SELECT 'gold_seller', to_json(r)
    FROM (SELECT *, true AS is_record FROM gold_seller UNION ALL BY NAME FROM marker) r
    UNION ALL SELECT 'gold_order', to_json(r)
    FROM (SELECT *, true AS is_record FROM gold_order UNION ALL BY NAME FROM marker) r
    UNION ALL SELECT 'gold_order_item', to_json(r)
    FROM (SELECT *, true AS is_record FROM gold_order_item UNION ALL BY NAME FROM marker) r
    UNION ALL SELECT 'gold_invoice', to_json(r)
    FROM (SELECT *, true AS is_record FROM gold_invoice UNION ALL BY NAME FROM marker) r
    UNION ALL SELECT 'gold_invoice_item', to_json(r)
    FROM (SELECT *, true AS is_record FROM gold_invoice_item UNION ALL BY NAME FROM marker) r
    UNION ALL SELECT 'gold_receivable', to_json(r)
    FROM (SELECT *, true AS is_record FROM gold_receivable UNION ALL BY NAME FROM marker) r
    UNION ALL SELECT 'gold_sales_census', to_json(r)
    FROM (SELECT *, true AS is_record FROM gold_sales_census UNION ALL BY NAME FROM marker) r
)
SELECT feed, (record ->> 'is_record')::BOOLEAN AS is_record, field_name, record ->> field_name AS field_value
FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM feeds)
WHERE field_name <> 'is_record'
