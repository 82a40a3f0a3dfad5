WITH changes AS (SELECT *, time_bucket(INTERVAL 4 HOUR, changed_at) AS period_start FROM timed_changes)
SELECT period_start, objectclas AS object_class, count(*) AS field_changes, count(DISTINCT objectid) AS objects,
    count(*) FILTER (chngind = 'D') AS deletes,
    count(*) FILTER (epoch_us(extracted_at) > epoch_us(period_start + INTERVAL 4 HOUR)) AS late_changes
FROM changes GROUP BY ALL
