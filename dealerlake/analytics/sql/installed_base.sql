WITH last_sales AS (
    SELECT *, count(*) OVER (PARTITION BY charg, werks, matnr) AS sales
    FROM current_billing
    WHERE vbtyp = 'M' AND NOT fksto AND '' NOT IN (charg, werks, matnr)
    QUALIFY row_number() OVER (
        PARTITION BY charg, werks, matnr
        ORDER BY fkdat DESC NULLS LAST, length(vbeln) DESC, vbeln DESC, length(posnr) DESC, posnr DESC
    ) = 1
)
SELECT equnr AS equipment_id, sernr AS serial_number, coalesce(sales, 0) AS times_sold, kunag AS owner_id,
    vbeln AS billing_id, fkdat AS sold_date
FROM current_equipment e LEFT JOIN last_sales s ON charg = charge AND werks = swerk AND s.matnr = e.matnr
