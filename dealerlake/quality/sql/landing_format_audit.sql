WITH landed(table_name, cells) AS (
    SELECT 'sales_order_raw', [
        ('kwmeng', false, r.kwmeng, t.kwmeng IS NULL), ('netwr', false, r.netwr, t.netwr IS NULL),
        ('audat', true, r.audat, t.audat IS NULL), ('erdat', true, r.erdat, t.erdat IS NULL)
    ] FROM sales_order_raw r JOIN (SELECT DISTINCT * FROM typed_sales_order) t USING (seq)
    UNION ALL SELECT 'billing_raw', [
        ('netwr_h', false, r.netwr_h, t.netwr_h IS NULL), ('fkimg', false, r.fkimg, t.fkimg IS NULL),
        ('netwr_i', false, r.netwr_i, t.netwr_i IS NULL), ('mwsbp', false, r.mwsbp, t.mwsbp IS NULL),
        ('fkdat', true, r.fkdat, t.fkdat IS NULL), ('erdat', true, r.erdat, t.erdat IS NULL)
    ] FROM billing_raw r JOIN (SELECT DISTINCT * FROM typed_billing) t USING (seq)
    UNION ALL SELECT 'receivable_raw', [
        ('dmbtr', false, r.dmbtr, t.dmbtr IS NULL), ('budat', true, r.budat, t.budat IS NULL),
        ('bldat', true, r.bldat, t.bldat IS NULL), ('zfbdt', true, r.zfbdt, t.zfbdt IS NULL),
        ('augdt', true, r.augdt, t.augdt IS NULL)
    ] FROM receivable_raw r JOIN (SELECT DISTINCT * FROM typed_receivable) t USING (seq)
), cells AS (
    SELECT table_name, cell[1] AS column_name, cell[2] AS is_date, trim(coalesce(cell[3], ''), ' ') AS written,
        cell[4] AS is_unreadable
    FROM (SELECT table_name, unnest(cells) AS cell FROM landed)
)
SELECT table_name, column_name,
    CASE
        WHEN written = '' THEN 'BLANK'
        WHEN is_date AND written IN ('00000000', '99991231', '9999-12-31') THEN 'SENTINEL'
        WHEN is_unreadable THEN 'UNREADABLE'
        WHEN is_date THEN if(length(written) = 10, 'ISO', 'COMPACT')
        WHEN written LIKE '%-' THEN 'TRAILING_MINUS'
        WHEN written LIKE '-%' THEN 'LEADING_MINUS'
        ELSE 'UNSIGNED'
    END AS form,
    count(*) AS value_count
FROM cells GROUP BY ALL
