SELECT seq, objectid AS customer_id, fname AS field_name, row_number() OVER history AS version,
    value_new AS field_value, changed_at AS valid_from, lead(changed_at) OVER history AS valid_to,
    coalesce(value_old <> lag(value_new) OVER history, false) AS follows_gap
FROM timed_changes SEMI JOIN current_change_log USING (seq)
WHERE objectclas = 'DEBI' AND chngind = 'U'
WINDOW history AS (PARTITION BY objectid, fname ORDER BY changed_at, seq)
