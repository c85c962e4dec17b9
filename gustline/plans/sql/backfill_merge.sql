-- needs: silver_measurements, backfill_rows
WITH all_rows AS (
    SELECT * FROM turbine_raw UNION ALL BY NAME SELECT * FROM backfill_rows
), merged AS (
    WITH turbine_raw AS (SELECT * FROM all_rows)
    SELECT * FROM ({{silver_measurements}})
)
SELECT
    turbine_id,
    timestamp,
    CASE
        WHEN earlier.run_id IS NULL THEN 'inserted'
        WHEN merged.run_id IS NULL THEN 'deleted'
        ELSE 'updated'
    END AS change_type,
    earlier.wind_speed AS old_wind_speed,
    earlier.wind_direction AS old_wind_direction,
    earlier.power_output AS old_power_output,
    merged.wind_speed AS new_wind_speed,
    merged.wind_direction AS new_wind_direction,
    merged.power_output AS new_power_output
FROM silver_measurements AS earlier
FULL JOIN merged USING (turbine_id, timestamp)
WHERE earlier.wind_speed IS DISTINCT FROM merged.wind_speed
    OR earlier.wind_direction IS DISTINCT FROM merged.wind_direction
    OR earlier.power_output IS DISTINCT FROM merged.power_output
