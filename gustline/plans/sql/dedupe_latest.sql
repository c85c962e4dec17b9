-- needs: ranked_copies
SELECT
    turbine_id, timestamp, wind_speed, wind_direction, power_output,
    source_file, source_file_modified_at, ingestion_timestamp, duplicate_count
FROM ranked_copies
WHERE copy_no = 1
