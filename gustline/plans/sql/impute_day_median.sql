-- needs: archive
SELECT
    turbine_id,
    timestamp,
    coalesce(wind_speed, quantile_disc(wind_speed, 0.5) OVER turbine_day) AS wind_speed,
    coalesce(power_output, quantile_disc(power_output, 0.5) OVER turbine_day) AS power_output,
    wind_speed IS NULL AND count(wind_speed) OVER turbine_day > 0 AS wind_speed_was_imputed,
    power_output IS NULL AND count(power_output) OVER turbine_day > 0 AS power_output_was_imputed
FROM archive
WINDOW turbine_day AS (PARTITION BY turbine_id, measurement_date)
