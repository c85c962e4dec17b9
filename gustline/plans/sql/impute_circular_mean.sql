-- needs: archive
SELECT
    turbine_id,
    timestamp,
    coalesce(
        wind_direction,
        round((360 + degrees(atan2(
            round(avg(sin(radians(wind_direction))) OVER turbine_day, 14) + 0,
            round(avg(cos(radians(wind_direction))) OVER turbine_day, 14) + 0
        ))) % 360, 6) % 360
    ) AS wind_direction,
    wind_direction IS NULL AND count(wind_direction) OVER turbine_day > 0
        AS wind_direction_was_imputed
FROM archive
WINDOW turbine_day AS (PARTITION BY turbine_id, measurement_date)
