-- The keyed, dated change rows, each once, with the moment of the change.
SELECT DISTINCT *,
    udate + if(
        regexp_full_match(utime, '([01][0-9]|2[0-3])([0-5][0-9]){2}'), try_strptime(utime, '%H%M%S')::TIME, TIME '00:00'
    ) AS changed_at
FROM keyed_change_log
WHERE udate IS NOT NULL
