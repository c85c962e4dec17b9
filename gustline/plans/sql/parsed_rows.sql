-- Every raw row with its typed values. Times are in UTC.
WITH typed AS (
    SELECT
        timestamp AS raw_timestamp,
        turbine_id AS raw_turbine_id,
        wind_speed AS raw_wind_speed,
        wind_direction AS raw_wind_direction,
        power_output AS raw_power_output,
        _rescued_data,
        source_file,
        timezone('UTC', source_file_modified_at) AS source_file_modified_at,
        timezone('UTC', ingestion_timestamp) AS ingestion_timestamp,
        string_split(source_file, '/')[-1] AS source_file_name,
        CASE
            WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND NOT starts_with(timestamp, '0000')
            THEN try_cast(timestamp AS TIMESTAMP)
        END AS parsed_time,
        CASE
            WHEN regexp_full_match(turbine_id, ' *[+-]?\d+ *') THEN try_cast(turbine_id AS BIGINT)
        END AS parsed_id,
        list_transform([wind_speed, wind_direction, power_output], lambda text: CASE
            WHEN regexp_full_match(
                text, '(?i) *([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan) *'
            )
            THEN try_cast(ltrim(trim(text, ' '), '+') AS DOUBLE)
        END) AS numbers
    FROM turbine_raw
)
SELECT
    * EXCLUDE (parsed_time, parsed_id, numbers),
    parsed_time AS timestamp,
    parsed_time::DATE AS measurement_date,
    parsed_id AS turbine_id,
    numbers[1] AS wind_speed,
    numbers[2] AS wind_direction,
    numbers[3] AS power_output,
    try_cast(regexp_extract(source_file_name, 'data_group_(\d+)\.csv$', 1) AS BIGINT)
        AS source_group_id,
    (if(parsed_id > 0, parsed_id::HUGEINT + 4, parsed_id) // 5)::BIGINT AS expected_source_group_id
FROM typed
