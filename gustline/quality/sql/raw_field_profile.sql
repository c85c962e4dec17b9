-- needs: parsed_rows
WITH fields AS (
    SELECT
        ingestion_timestamp::DATE AS ingestion_date,
        unnest(['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output'])
            AS field_name,
        unnest([
            raw_timestamp, raw_turbine_id, raw_wind_speed, raw_wind_direction, raw_power_output
        ])
            AS text,
        unnest([epoch(timestamp), turbine_id, wind_speed, wind_direction, power_output]) AS parsed
    FROM parsed_rows
)
SELECT
    ingestion_date,
    field_name,
    count(*) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (trim(text, ' ') = '') AS blank_count,
    count(*) FILTER (trim(text, ' ') <> '' AND parsed IS NULL) AS malformed_count,
    count(parsed) AS parsed_count,
    count(DISTINCT text) AS distinct_texts,
    max(length(text))::INTEGER AS max_length
FROM fields
GROUP BY ALL
