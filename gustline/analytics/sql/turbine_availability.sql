-- needs: judged_hours
WITH span AS (
    SELECT unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR)) AS timestamp
    FROM archive
)
SELECT
    date_trunc('week', timestamp)::DATE AS week_start,
    turbine_id,
    count(*) FILTER (state = 'running') AS running_hours,
    count(*) FILTER (state = 'standstill') AS standstill_hours,
    count(*) FILTER (state = 'weather') AS weather_hours,
    count(*) FILTER (state IS NULL) AS unknown_hours,
    coalesce(sum(power_output), 0) AS energy_mwh,
    if(standstill_hours = 0, 0, sum(usual) FILTER (state = 'standstill')) AS lost_energy_mwh,
    running_hours / nullif(running_hours + standstill_hours, 0) AS time_availability,
    energy_mwh / nullif(energy_mwh + lost_energy_mwh, 0) AS energy_availability
FROM (SELECT turbine_id, timestamp FROM turbines, span)
LEFT JOIN judged_hours USING (turbine_id, timestamp)
GROUP BY week_start, turbine_id
