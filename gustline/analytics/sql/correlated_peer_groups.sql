WITH RECURSIVE speeds AS (
    SELECT turbine_id, farm_id, timestamp, wind_speed
    FROM turbine_readings
    JOIN turbines USING (turbine_id)
    WHERE wind_speed IS NOT NULL
), links AS MATERIALIZED (
    SELECT own.turbine_id, other.turbine_id AS partner
    FROM speeds AS own
    JOIN speeds AS other USING (farm_id, timestamp)
    WHERE other.turbine_id <> own.turbine_id
    GROUP BY ALL
    HAVING count(*) >= 48 AND corr(own.wind_speed, other.wind_speed) BETWEEN 0.98 AND 2
), reached AS (
    SELECT turbine_id, turbine_id AS origin FROM turbines
    UNION
    SELECT partner, origin FROM reached JOIN links USING (turbine_id)
), grouped AS (
    SELECT turbine_id, min(origin) AS peer_group_id, count(*) AS group_size
    FROM reached
    GROUP BY turbine_id
)
SELECT turbine_id, farm_id, peer_group_id, group_size, count(partner) AS link_count
FROM turbines
JOIN grouped USING (turbine_id)
LEFT JOIN links USING (turbine_id)
GROUP BY ALL
