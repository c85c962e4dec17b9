-- needs: daily_averages
WITH compared AS (
    SELECT
        measurement_date,
        turbine_id,
        turbine_id // 5 + (turbine_id % 5 > 0)::BIGINT AS source_group_id,
        count(own) OVER others AS peer_count,
        own AS avg_power_output_mw,
        avg(own) OVER others AS peer_mean_mw,
        stddev_samp(own) OVER others AS peer_stddev_mw
    FROM daily_averages
    WINDOW others AS (
        PARTITION BY measurement_date, turbine_id // 5 + (turbine_id % 5 > 0)::BIGINT
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT
    *,
    if(peer_stddev_mw > 1e-6, round((avg_power_output_mw - peer_mean_mw) / peer_stddev_mw, 6), NULL)
        AS z_score,
    coalesce(abs(z_score) > 2, false) AS is_anomaly
FROM compared
