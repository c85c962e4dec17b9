-- needs: parsed_rows
SELECT
    raw_timestamp, raw_turbine_id, raw_wind_speed, raw_wind_direction, raw_power_output,
    timestamp, measurement_date, turbine_id, wind_speed, wind_direction, power_output,
    source_file, source_file_name, source_group_id, expected_source_group_id
FROM parsed_rows
