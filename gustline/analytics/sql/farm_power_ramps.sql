-- needs: archive
SELECT
    farm_id, later.timestamp,
    count(*) AS turbine_count,
    sum(later.power_output - earlier.power_output) AS power_change_mw,
    sum(turbines.rated_power_mw) AS rated_power_mw,
    power_change_mw / sum(turbines.rated_power_mw) AS ramp_share
FROM turbines
JOIN archive AS later USING (turbine_id)
JOIN archive AS earlier
    ON earlier.turbine_id = later.turbine_id
    AND earlier.timestamp = later.timestamp - INTERVAL 1 HOUR
WHERE turbines.rated_power_mw > 0 AND later.power_output - earlier.power_output IS NOT NULL
GROUP BY farm_id, later.timestamp
HAVING round(abs(ramp_share), 9) >= 0.2
