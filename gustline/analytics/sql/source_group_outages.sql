-- needs: expected_readings
WITH hours AS (
    SELECT
        turbine_id // 5 + (turbine_id % 5 > 0)::BIGINT AS source_group_id,
        timestamp,
        count(*) AS turbine_count,
        count_if(is_present) AS present
    FROM expected_readings
    GROUP BY ALL
)
SELECT
    source_group_id,
    timestamp::DATE AS measurement_date,
    turbine_count,
    count(*) FILTER (present = 0) AS silent_hours,
    count(*) FILTER (present BETWEEN 1 AND turbine_count - 1) AS partial_hours,
    count(*) FILTER (present = turbine_count) AS complete_hours
FROM hours
GROUP BY ALL
