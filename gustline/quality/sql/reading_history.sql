-- needs: ranked_copies
WITH states AS (
    SELECT *, [wind_speed, wind_direction, power_output] AS readings
    FROM ranked_copies
    QUALIFY copy_no = min(copy_no) OVER (PARTITION BY turbine_id, timestamp, ingestion_timestamp)
), changes AS (
    SELECT *
    FROM states
    QUALIFY readings IS DISTINCT FROM
        lag(readings) OVER (PARTITION BY turbine_id, timestamp ORDER BY ingestion_timestamp)
)
SELECT
    turbine_id,
    timestamp,
    (row_number() OVER history)::INTEGER AS version_no,
    wind_speed, wind_direction, power_output,
    ingestion_timestamp AS valid_from,
    lead(ingestion_timestamp) OVER history AS valid_to,
    lead(ingestion_timestamp) OVER history IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY turbine_id, timestamp ORDER BY ingestion_timestamp)
