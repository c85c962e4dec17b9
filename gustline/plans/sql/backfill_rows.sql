-- The backfill in the shape of the raw table, ingested after everything else.
SELECT
    *,
    NULL::VARCHAR AS _rescued_data,
    NULL::TIMESTAMPTZ AS source_file_modified_at,
    TIMESTAMPTZ '9000-01-01 00:00:00+00' AS ingestion_timestamp
FROM turbine_backfill
