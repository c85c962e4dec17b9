WITH vanes AS (
    SELECT turbine_id, farm_id, timestamp, radians(wind_direction) AS angle
    FROM turbine_readings
    JOIN turbines USING (turbine_id)
    WHERE wind_direction IS NOT NULL
), differences AS (
    SELECT
        own.turbine_id,
        own.farm_id,
        own.angle - atan2(avg(sin(other.angle)), avg(cos(other.angle))) AS difference
    FROM vanes AS own
    JOIN vanes AS other USING (farm_id, timestamp)
    WHERE other.turbine_id <> own.turbine_id
    GROUP BY own.turbine_id, own.farm_id, own.timestamp, own.angle
    HAVING sqrt(avg(sin(other.angle)) ** 2 + avg(cos(other.angle)) ** 2) >= 1e-6
), means AS (
    SELECT
        turbine_id,
        farm_id,
        count(*) AS compared_hours,
        round(degrees(atan2(avg(sin(difference)), avg(cos(difference)))), 6) AS turn,
        sqrt(avg(sin(difference)) ** 2 + avg(cos(difference)) ** 2) AS steadiness
    FROM differences
    GROUP BY ALL
)
SELECT
    turbine_id, farm_id, compared_hours,
    if(steadiness < 1e-6, NULL, if(turn = -180, 180, turn)) AS offset_degrees,
    steadiness
FROM means
