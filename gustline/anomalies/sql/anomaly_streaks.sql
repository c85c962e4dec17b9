-- needs: gold_power_anomalies
WITH flags AS (
    SELECT
        *,
        if(z_score < 0, 'low', 'high') AS side,
        window_start - to_days(
            row_number() OVER (PARTITION BY turbine_id, z_score < 0 ORDER BY window_start)
        ) AS run
    FROM gold_power_anomalies
    WHERE is_anomaly
)
SELECT
    turbine_id,
    min(window_start) AS streak_start,
    max(window_end) AS streak_end,
    side,
    count(*) AS window_count,
    arg_max(z_score, abs(z_score)) AS peak_z_score
FROM flags
GROUP BY turbine_id, side, run
