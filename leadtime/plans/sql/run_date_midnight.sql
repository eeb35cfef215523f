-- The calendar day a run started, at midnight.
SELECT run_id, CAST(CAST(started_at AS DATE) AS TIMESTAMP) AS as_of FROM refresh_runs
