-- All the delays whose quantiles approx_payment_days estimates.
SELECT bukrs AS company_code, zterm AS payment_terms, list(augdt - zfbdt ORDER BY augdt - zfbdt) AS delays
FROM current_receivable
WHERE shkzg = 'S' AND augbl <> '' AND zfbdt IS NOT NULL AND augdt IS NOT NULL
GROUP BY ALL
