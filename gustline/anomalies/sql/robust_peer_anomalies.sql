-- needs: daily_averages
WITH centred AS (
    SELECT
        measurement_date,
        turbine_id,
        round(own, 9) AS avg_power_output_mw,
        quantile_disc(round(own, 9), 0.5) OVER (PARTITION BY measurement_date)
            AS median_power_output_mw
    FROM daily_averages
), scaled AS (
    SELECT
        *,
        quantile_disc(abs(avg_power_output_mw - median_power_output_mw), 0.5)
            OVER (PARTITION BY measurement_date) AS mad_mw
    FROM centred
)
SELECT
    *,
    round((avg_power_output_mw - median_power_output_mw) / (1.4826 * nullif(mad_mw, 0)), 6)
        AS robust_z_score,
    coalesce(abs(robust_z_score) > 2, false) AS is_anomaly
FROM scaled
