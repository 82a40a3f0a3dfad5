-- The sample dealer's three runs, each with the moment before which it sees rows.
SELECT run_no, epoch_us(day::TIMESTAMP) AS cutoff
FROM (VALUES (1, DATE '2024-07-01'), (2, DATE '2025-01-01'), (3, NULL)) runs(run_no, day)
