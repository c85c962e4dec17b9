-- needs: backfill_rows
WITH turbine_raw AS (SELECT * FROM backfill_rows)
SELECT
    turbine_id, timestamp, wind_speed, wind_direction, power_output,
    wind_speed_was_imputed, wind_direction_was_imputed, power_output_was_imputed,
    duplicate_count, source_file, source_file_modified_at
FROM ({{silver_measurements}})
