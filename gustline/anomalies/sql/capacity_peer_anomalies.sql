-- needs: daily_averages
WITH compared AS (
    SELECT
        *,
        own / rated_power_mw AS share,
        avg(own / rated_power_mw) OVER peers AS mean,
        nullif(stddev_samp(own / rated_power_mw) OVER peers, 0) AS deviation
    FROM daily_averages
    JOIN turbines USING (turbine_id)
    WHERE rated_power_mw > 0
    WINDOW peers AS (PARTITION BY measurement_date)
)
SELECT
    measurement_date, turbine_id,
    share AS capacity_factor,
    mean AS fleet_capacity_factor,
    round((share - mean) / deviation, 6) AS z_score,
    coalesce(abs(share - mean) > 2 * deviation, false) AS is_anomaly
FROM compared
