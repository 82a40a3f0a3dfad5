WITH years AS (
    SELECT year(fkdat)::INT AS billing_year, waerk AS currency, parnr AS seller_id,
        count(DISTINCT vbeln) AS documents,
        coalesce(sum(if(vbtyp IN ('O', 'N'), -abs(netwr_i), netwr_i)), 0)::DECIMAL(28,2) AS net
    FROM current_billing
    WHERE NOT fksto AND sfakn = '' AND fkdat IS NOT NULL AND parnr <> ''
    GROUP BY ALL
)
SELECT billing_year, currency, seller_id, seller_name, documents, net,
    rank() OVER (PARTITION BY billing_year, currency ORDER BY net DESC) AS seller_rank
FROM years LEFT JOIN current_seller USING (seller_id)
