-- needs: daily_averages
WITH RECURSIVE passes AS (
    SELECT measurement_date, 1 AS pass_no, list(own) AS remaining
    FROM daily_averages
    GROUP BY measurement_date
    UNION ALL
    SELECT measurement_date, pass_no + 1, kept
    FROM (
        SELECT *, list_filter(remaining, lambda x: abs(x - mean) <= (3 + 1e-9) * deviation) AS kept
        FROM (
            SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS deviation
            FROM passes
        )
    )
    WHERE deviation > 0 AND len(kept) < len(remaining)
)
SELECT
    measurement_date,
    turbine_id,
    own AS avg_power_output_mw,
    min(pass_no - 1) FILTER (NOT list_contains(remaining, own)) AS clipped_round,
    arg_max(list_avg(remaining), pass_no) AS clipped_mean_mw,
    arg_max_null(list_stddev_samp(remaining), pass_no) AS clipped_stddev_mw,
    coalesce(abs(own - clipped_mean_mw) > 2 * clipped_stddev_mw + 1e-12, false) AS is_anomaly
FROM daily_averages
JOIN passes USING (measurement_date)
GROUP BY measurement_date, turbine_id, own
