SELECT
    * REPLACE (
        timezone('UTC', source_file_modified_at) AS source_file_modified_at,
        timezone('UTC', ingestion_timestamp) AS ingestion_timestamp
    ),
    count(*) OVER copies AS copy_count,
    timezone('UTC', min(ingestion_timestamp) OVER copies) AS first_ingested_at
FROM turbine_raw
WINDOW copies AS (
    PARTITION BY
        timestamp, turbine_id, wind_speed, wind_direction, power_output, _rescued_data,
        string_split(source_file, '/')[-1]
)
QUALIFY row_number() OVER (
    copies ORDER BY
        ingestion_timestamp DESC, source_file_modified_at DESC NULLS LAST, source_file DESC,
        run_id DESC
) = 1
