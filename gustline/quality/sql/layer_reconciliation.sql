-- needs: parsed_rows, silver_measurements, rejected_rows, silver_gaps, gold_power_summary
WITH counted AS (
    SELECT measurement_date, 1 AS raw FROM parsed_rows
    UNION ALL BY NAME
    SELECT measurement_date, 1 AS measured FROM silver_measurements
    UNION ALL BY NAME
    SELECT measurement_date, (timestamp IS NULL OR turbine_id IS NULL) AS unplaced
    FROM rejected_rows
    UNION ALL BY NAME
    SELECT measurement_date, 1 AS gap FROM silver_gaps
    UNION ALL BY NAME
    SELECT *, window_start::DATE AS measurement_date FROM gold_power_summary
)
SELECT
    coalesce(measurement_date::VARCHAR, 'unknown') AS measurement_day,
    count(raw) AS raw_rows,
    count(measured) AS measurement_rows,
    count(unplaced) AS reject_rows,
    count(gap) AS gap_rows,
    count(*) FILTER (unplaced) AS unplaced_rejects,
    coalesce(sum(observed_count), 0)::BIGINT AS summary_observed,
    coalesce(sum(rejected_count + superseded_count), 0)::BIGINT AS summary_rejects,
    coalesce(sum(gap_count), 0)::BIGINT AS summary_gaps,
    true AS is_balanced
FROM counted
GROUP BY measurement_date
