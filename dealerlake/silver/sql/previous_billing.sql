-- The current billing rows as they were at the previous cut-off.
SELECT * FROM keyed_billing
WHERE extracted_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY vbeln, posnr ORDER BY seq DESC) = 1 AND change_mode <> 'D'
