WITH lines AS (
    SELECT bukrs AS company_code, kunnr AS customer_id, waers AS currency,
        coalesce(dmbtr, 0) * if(shkzg = 'H', -1, 1) AS owed, coalesce(DATE '2025-06-30' - zfbdt, 0) AS age
    FROM current_receivable WHERE augbl = ''
)
SELECT company_code, customer_id, currency, name AS customer_name, count(*) AS open_lines,
    sum(if(age <= 0, owed, 0))::DECIMAL(28,2) AS not_due,
    sum(if(age BETWEEN 1 AND 30, owed, 0))::DECIMAL(28,2) AS days_1_30,
    sum(if(age BETWEEN 31 AND 60, owed, 0))::DECIMAL(28,2) AS days_31_60,
    sum(if(age BETWEEN 61 AND 90, owed, 0))::DECIMAL(28,2) AS days_61_90,
    sum(if(age > 90, owed, 0))::DECIMAL(28,2) AS days_over_90,
    sum(owed)::DECIMAL(28,2) AS balance
FROM lines LEFT JOIN silver_customer USING (customer_id)
GROUP BY ALL
