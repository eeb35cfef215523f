-- Distinct non-null sources and destinations.
SELECT CAST(count(DISTINCT fabricator_guid) AS BIGINT) AS n_sources,
       CAST(count(DISTINCT warehouse_guid) AS BIGINT) AS n_destinations
FROM receipt_history
