-- needs: ranked_copies
-- The latest copies, with their readings after filling as speed, direction and power.
SELECT
    *,
    coalesce(wind_speed, quantile_disc(wind_speed, 0.5) OVER turbine_day) AS speed,
    coalesce(
        wind_direction,
        round((360 + degrees(atan2(
            round(avg(sin(radians(wind_direction))) OVER turbine_day, 14) + 0,
            round(avg(cos(radians(wind_direction))) OVER turbine_day, 14) + 0
        ))) % 360, 6) % 360
    ) AS direction,
    coalesce(power_output, quantile_disc(power_output, 0.5) OVER turbine_day) AS power
FROM ranked_copies
WHERE copy_no = 1
WINDOW turbine_day AS (PARTITION BY turbine_id, measurement_date)
