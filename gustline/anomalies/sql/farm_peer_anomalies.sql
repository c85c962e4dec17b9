-- needs: archive, daily_averages
WITH expected AS (
    SELECT *, unnest((SELECT list(DISTINCT measurement_date) FROM archive)) AS measurement_date
    FROM turbines
), compared AS (
    SELECT *, avg(own) OVER peers AS mean, stddev_samp(own) OVER peers AS deviation
    FROM expected
    LEFT JOIN daily_averages USING (turbine_id, measurement_date)
    WINDOW peers AS (PARTITION BY farm_id, measurement_date)
)
SELECT
    measurement_date, turbine_id, farm_id,
    own AS avg_power_output_mw,
    mean AS farm_mean_power_output_mw,
    deviation AS farm_stddev_power_output_mw,
    round((own - mean) / nullif(deviation, 0), 6) AS z_score,
    coalesce(deviation > 0 AND abs(own - mean) > 2 * deviation, false) AS is_anomaly,
    CASE
        WHEN own IS NULL THEN 'missing_measurements'
        WHEN deviation > 0 THEN 'evaluated'
        ELSE 'insufficient_variance'
    END AS evaluation_status
FROM compared
