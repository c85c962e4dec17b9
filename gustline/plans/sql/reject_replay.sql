-- needs: checked_rows, silver_measurements
WITH unrescued AS (
    SELECT * REPLACE (NULL::VARCHAR AS _rescued_data) FROM turbine_raw
), relaxed AS (
    WITH turbine_raw AS (SELECT * FROM unrescued)
    SELECT * FROM ({{silver_measurements}})
), replayed AS (
    SELECT turbine_id, timestamp, count(*) AS replayed_rows
    FROM checked_rows
    WHERE codes = ['rescued_data_present']
    GROUP BY ALL
)
SELECT
    replayed.*,
    earlier.run_id IS NOT NULL AS was_measured,
    relaxed.run_id IS NOT NULL AS is_measured,
    relaxed.wind_speed, relaxed.wind_direction, relaxed.power_output, relaxed.duplicate_count
FROM replayed
LEFT JOIN silver_measurements AS earlier USING (turbine_id, timestamp)
LEFT JOIN relaxed USING (turbine_id, timestamp)
