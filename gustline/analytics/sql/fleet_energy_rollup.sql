-- needs: expected_readings
WITH units AS (
    SELECT
        *,
        unnest(['turbine', 'farm', 'fleet']) AS level,
        unnest([turbine_id, farm_id, 0]) AS unit_id
    FROM expected_readings
)
SELECT
    date_trunc('week', timestamp)::DATE AS week_start,
    level,
    unit_id,
    count(*) AS expected_hours,
    count(power_output) AS observed_hours,
    coalesce(sum(power_output), 0) AS energy_mwh,
    100 * count(power_output) / count(*) AS completeness_pct,
    sum(power_output) FILTER (rated_power_mw > 0)
        / sum(rated_power_mw) FILTER (rated_power_mw > 0 AND power_output IS NOT NULL)
        AS capacity_factor
FROM units
GROUP BY ALL
