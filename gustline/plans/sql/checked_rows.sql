-- needs: parsed_rows
-- Every parsed row with the list of rules that it breaks.
SELECT
    *,
    list_filter([
        if(timestamp IS NULL, 'invalid_timestamp', NULL),
        if(minute(timestamp) + second(timestamp) > 0, 'timestamp_not_on_hour', NULL),
        if(turbine_id IN (SELECT turbine_id FROM turbines), NULL, 'invalid_turbine_id'),
        if(source_group_id IS NULL, 'invalid_source_file', NULL),
        if(source_group_id <> expected_source_group_id, 'turbine_file_mismatch', NULL),
        if(wind_speed IS NULL AND trim(raw_wind_speed, ' ') <> '', 'invalid_wind_speed', NULL),
        if(wind_speed NOT BETWEEN 0 AND 60, 'wind_speed_out_of_range', NULL),
        if(
            wind_direction IS NULL AND trim(raw_wind_direction, ' ') <> '',
            'invalid_wind_direction', NULL
        ),
        if(wind_direction NOT BETWEEN 0 AND 359, 'wind_direction_out_of_range', NULL),
        if(
            power_output IS NULL AND trim(raw_power_output, ' ') <> '',
            'invalid_power_output', NULL
        ),
        if(power_output NOT BETWEEN 0 AND 10, 'power_output_out_of_range', NULL),
        if(trim(_rescued_data, ' ') <> '', 'rescued_data_present', NULL)
    ], lambda code: code IS NOT NULL) AS codes
FROM parsed_rows
