-- needs: archive
-- Every listed turbine at every hour of the archive's span, with its reading if it sent one.
WITH expected AS (
    SELECT *, unnest((
        SELECT generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR) FROM archive
    )) AS timestamp
    FROM turbines
)
SELECT expected.*, power_output, ingestion_timestamp IS NOT NULL AS is_present
FROM expected
LEFT JOIN archive USING (turbine_id, timestamp)
