-- needs: checked_rows
SELECT
    raw_timestamp, raw_turbine_id, raw_wind_speed, raw_wind_direction, raw_power_output,
    source_file,
    coalesce(array_to_string(codes, ','), '') AS validation_errors,
    len(codes) = 0 AS is_valid
FROM checked_rows
