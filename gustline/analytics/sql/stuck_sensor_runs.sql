-- needs: archived_values
WITH numbered AS (
    SELECT *, timestamp - to_hours(
        row_number() OVER (PARTITION BY turbine_id, field_name, reading ORDER BY timestamp)
    ) AS run
    FROM archived_values
)
SELECT
    turbine_id,
    field_name,
    min(timestamp) AS run_start,
    max(timestamp) AS run_end,
    count(*) AS run_hours,
    reading AS stuck_value
FROM numbered
GROUP BY turbine_id, field_name, reading, run
HAVING count(*) >= 6
