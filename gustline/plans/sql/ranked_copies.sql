-- needs: checked_rows
-- The valid rows, numbered within their turbine-hour from the latest.
SELECT
    *,
    row_number() OVER (
        PARTITION BY turbine_id, timestamp
        ORDER BY
            ingestion_timestamp DESC, source_file_modified_at DESC NULLS LAST, source_file DESC,
            raw_wind_speed DESC NULLS LAST, raw_wind_direction DESC NULLS LAST,
            raw_power_output DESC NULLS LAST, raw_turbine_id DESC
    ) AS copy_no,
    count(*) OVER (PARTITION BY turbine_id, timestamp) AS duplicate_count
FROM checked_rows
WHERE len(codes) = 0
