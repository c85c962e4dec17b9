SELECT
    coalesce(model, '(unknown)') AS model,
    floor(2 * wind_speed)::INTEGER AS speed_bin,
    count(*) AS reading_count,
    count(DISTINCT turbine_id) AS turbine_count,
    avg(power_output) AS avg_power_output_mw,
    quantile_disc(power_output, 0.5) AS median_power_output_mw,
    stddev_samp(power_output) AS stddev_power_output_mw
FROM turbine_readings
LEFT JOIN turbines USING (turbine_id)
WHERE wind_speed IS NOT NULL AND power_output IS NOT NULL
GROUP BY 1, 2
