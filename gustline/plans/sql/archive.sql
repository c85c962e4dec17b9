-- The typed readings, with their times in UTC and their day.
SELECT
    * REPLACE (
        timezone('UTC', timestamp) AS timestamp,
        timezone('UTC', ingestion_timestamp) AS ingestion_timestamp
    ),
    timezone('UTC', timestamp)::DATE AS measurement_date
FROM turbine_readings
