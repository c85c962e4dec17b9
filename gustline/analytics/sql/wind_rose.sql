SELECT
    farm_id,
    floor((wind_direction + 11.25) / 22.5)::INTEGER % 16 AS sector,
    count(*) AS reading_count,
    count(*) / sum(count(*)) OVER (PARTITION BY farm_id) AS share,
    avg(wind_speed) AS avg_wind_speed,
    coalesce(sum(power_output), 0) AS energy_mwh
FROM turbine_readings
JOIN turbines USING (turbine_id)
WHERE wind_direction IS NOT NULL
GROUP BY farm_id, sector
