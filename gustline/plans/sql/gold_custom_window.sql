-- needs: archive
WITH measured AS (
    SELECT * FROM archive WHERE power_output IS NOT NULL
), expected AS (
    SELECT turbine_id, unnest((
        SELECT generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR) FROM measured
    )) AS timestamp
    FROM turbines
), windows AS (
    SELECT
        time_bucket(INTERVAL 7 HOUR, timestamp, TIMESTAMP '1970-01-01') AS window_start,
        turbine_id,
        count(power_output)::INTEGER AS observed_count,
        count_if(power_output IS NULL)::INTEGER AS gap_count,
        avg(power_output) AS own
    FROM expected
    FULL JOIN measured USING (turbine_id, timestamp)
    GROUP BY ALL
), compared AS (
    SELECT *, avg(own) OVER peers AS mean, stddev_samp(own) OVER peers AS deviation
    FROM windows
    WINDOW peers AS (PARTITION BY window_start)
)
SELECT
    window_start,
    window_start + INTERVAL 7 HOUR AS window_end,
    turbine_id,
    7 AS expected_count,
    observed_count,
    gap_count,
    round(100 * observed_count / 7, 2) AS completeness_pct,
    own AS avg_power_output_mw,
    round((own - mean) / nullif(deviation, 0), 6) AS z_score,
    coalesce(deviation > 0 AND abs(own - mean) > 1.5 * deviation, false) AS is_anomaly,
    CASE
        WHEN own IS NULL THEN 'missing_measurements'
        WHEN deviation > 0 THEN 'evaluated'
        ELSE 'insufficient_variance'
    END AS evaluation_status
FROM compared
