-- needs: archive, expected_readings
WITH numbered AS (
    SELECT *, count_if(is_present) OVER (PARTITION BY turbine_id ORDER BY timestamp) AS reports
    FROM expected_readings
)
SELECT
    turbine_id,
    min(timestamp) AS outage_start,
    max(timestamp) + INTERVAL 1 HOUR AS outage_end,
    count(*) AS missing_hours,
    max(timestamp) = (SELECT max(timestamp) FROM archive) AS is_ongoing
FROM numbered
WHERE NOT is_present
GROUP BY turbine_id, reports
