-- needs: checked_rows, dedupe_latest
SELECT
    turbine_id, source_group_id, expected_source_group_id,
    count(*) AS misrouted_rows,
    min(timestamp) AS first_timestamp,
    max(timestamp) AS last_timestamp,
    count(DISTINCT timestamp) FILTER (len(codes) = 1 AND duplicate_count IS NULL) AS lost_hours
FROM checked_rows
JOIN turbines USING (turbine_id)
LEFT JOIN dedupe_latest USING (turbine_id, timestamp)
WHERE list_contains(codes, 'turbine_file_mismatch')
GROUP BY ALL
