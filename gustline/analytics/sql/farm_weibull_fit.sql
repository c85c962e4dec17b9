SELECT
    farm_id,
    count(*) AS reading_count,
    count(*) FILTER (wind_speed = 0) AS calm_count,
    avg(wind_speed) AS avg_wind_speed,
    pi() / sqrt(6) / nullif(stddev_samp(ln(nullif(wind_speed, 0))), 0) AS weibull_shape,
    exp(avg(ln(nullif(wind_speed, 0))) + 0.5772156649015329 / weibull_shape) AS weibull_scale,
    avg(0.5 * 1.225 * wind_speed ** 3) AS power_density_w_m2
FROM turbine_readings
JOIN turbines USING (turbine_id)
WHERE wind_speed IS NOT NULL
GROUP BY farm_id
