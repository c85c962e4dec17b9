-- needs: silver_measurements
SELECT
    turbine_id,
    measurement_date,
    count(*) AS measurement_count,
    count(*) FILTER (wind_speed_was_imputed) AS imputed_speed_count,
    count(*) FILTER (wind_direction_was_imputed) AS imputed_direction_count,
    count(*) FILTER (power_output_was_imputed) AS imputed_power_count,
    count(*) FILTER (
        wind_speed_was_imputed AND wind_direction_was_imputed AND power_output_was_imputed
    ) AS fully_imputed_count,
    avg(power_output) AS avg_power_output_mw,
    avg(power_output) FILTER (NOT power_output_was_imputed) AS measured_avg_power_output_mw
FROM silver_measurements
GROUP BY ALL
HAVING bool_or(wind_speed_was_imputed OR wind_direction_was_imputed OR power_output_was_imputed)
