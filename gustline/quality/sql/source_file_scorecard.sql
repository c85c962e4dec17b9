-- needs: silver_measurements, rejected_rows
SELECT
    source_file,
    count(*) AS raw_rows,
    count_if(kind = 'accepted')::BIGINT AS accepted_rows,
    count_if(kind = 'invalid')::BIGINT AS invalid_rows,
    count_if(kind = 'superseded')::BIGINT AS superseded_rows,
    count_if(kind = 'unfillable')::BIGINT AS unfillable_rows,
    count(DISTINCT ingestion_timestamp) AS load_count,
    max(ingestion_timestamp) AS last_ingested_at
FROM (
    SELECT source_file, ingestion_timestamp, 'accepted' AS kind FROM silver_measurements
    UNION ALL
    SELECT source_file, ingestion_timestamp, kind FROM rejected_rows
)
GROUP BY source_file
