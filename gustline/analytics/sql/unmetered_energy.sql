-- needs: expected_readings
WITH estimated AS (
    SELECT *, avg(power_output) OVER (PARTITION BY farm_id, timestamp) AS estimate
    FROM expected_readings
)
SELECT
    turbine_id,
    timestamp::DATE AS measurement_date,
    farm_id,
    count(*) AS unmetered_hours,
    count(estimate) AS estimated_hours,
    sum(estimate) AS estimated_energy_mwh
FROM estimated
WHERE power_output IS NULL
GROUP BY ALL
