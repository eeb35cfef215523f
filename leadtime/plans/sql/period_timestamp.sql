-- Run dates and starts printed day-first, and the run date parsed back.
SELECT run_id, strftime(run_date, '%d.%m.%Y %H:%M:%S') AS run_date_text,
       strftime(started_at, '%d.%m.%Y %H:%M:%S') AS started_at_text,
       strptime(strftime(run_date, '%d.%m.%Y %H:%M:%S'), '%d.%m.%Y %H:%M:%S') AS run_date_parsed
FROM refresh_runs
