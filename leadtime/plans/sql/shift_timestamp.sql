-- A run's start moved back 31 days, on one day and on one week.
SELECT run_id, started_at - INTERVAL 31 DAY AS window_start, started_at + INTERVAL 1 DAY AS next_day,
       started_at + INTERVAL 7 DAY AS next_week
FROM refresh_runs
