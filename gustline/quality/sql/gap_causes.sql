-- needs: silver_gaps, rejected_rows
SELECT
    gap.turbine_id,
    gap.timestamp,
    CASE
        WHEN bool_or(kind = 'unfillable') THEN 'unfillable'
        WHEN count(kind) > 0 THEN 'invalid'
        ELSE 'never_sent'
    END AS cause,
    count(kind) AS reject_rows,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(codes)))), ','), '')
        AS error_codes
FROM silver_gaps AS gap
LEFT JOIN rejected_rows AS sent
    ON sent.turbine_id = gap.turbine_id AND date_trunc('hour', sent.timestamp) = gap.timestamp
GROUP BY ALL
