-- Whole days between a run's date and its actual start.
SELECT run_id, CAST(floor(abs(date_diff('microsecond', run_date, started_at)) / 86400000000) AS INTEGER) AS start_delay_days
FROM refresh_runs
