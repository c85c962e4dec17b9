-- needs: rejected_rows
SELECT
    ingestion_timestamp::DATE AS ingestion_date,
    error_code,
    count(*) AS reject_rows,
    count_if(len(codes) = 1)::BIGINT AS sole_cause_rows,
    count(DISTINCT turbine_id) AS turbine_count,
    count(DISTINCT source_file) AS file_count
FROM (SELECT *, unnest(codes) AS error_code FROM rejected_rows)
GROUP BY ALL
