-- needs: judged_hours
WITH idle AS (
    SELECT
        *,
        timestamp - to_hours(row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp)) AS run
    FROM judged_hours
    WHERE state = 'standstill'
)
SELECT
    turbine_id,
    min(timestamp) AS standstill_start,
    max(timestamp) + INTERVAL 1 HOUR AS standstill_end,
    count(*) AS standstill_hours,
    avg(wind_speed) AS avg_wind_speed,
    sum(usual) AS lost_energy_mwh
FROM idle
GROUP BY turbine_id, run
HAVING count(*) >= 3
