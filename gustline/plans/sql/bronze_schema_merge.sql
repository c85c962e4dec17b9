SELECT * REPLACE (
    timezone('UTC', source_file_modified_at) AS source_file_modified_at,
    timezone('UTC', ingestion_timestamp) AS ingestion_timestamp
)
FROM turbine_raw
UNION ALL BY NAME
SELECT * FROM turbine_backfill
