SELECT bukrs AS company_code, waers AS currency,
    CASE WHEN augbl <> '' THEN 'Liquidado' WHEN zfbdt < DATE '2025-06-30' THEN 'Atrasado' ELSE 'Aberto' END AS status,
    count(*) AS line_count, sum(coalesce(dmbtr, 0) * if(shkzg = 'H', -1, 1))::DECIMAL(28,2) AS amount
FROM current_receivable
GROUP BY ALL
