-- needs: reading_history
WITH hours AS (
    SELECT
        timestamp::DATE AS measurement_date,
        min(valid_from) AS first_at,
        max(valid_from) AS last_change_at,
        unnest([6, 24, 72, 168]) AS waited_hours
    FROM reading_history
    GROUP BY turbine_id, timestamp
), waits AS (
    SELECT
        *,
        measurement_date + to_hours(24 + waited_hours) AS deadline,
        deadline <= (SELECT max(ingestion_timestamp) FROM checked_rows) AS has_passed
    FROM hours
)
SELECT
    measurement_date, waited_hours,
    count(*) AS turbine_hours,
    if(has_passed, count(*) FILTER (first_at <= deadline), NULL) AS arrived_hours,
    if(has_passed, count(*) FILTER (last_change_at <= deadline), NULL) AS settled_hours,
    has_passed,
    100 * arrived_hours / turbine_hours AS arrived_pct
FROM waits
GROUP BY measurement_date, waited_hours, has_passed
