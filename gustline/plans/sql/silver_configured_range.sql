WITH numbered AS (
    SELECT row_number() OVER () AS turbine_id FROM turbines
)
SELECT
    turbine_id,
    bool_or(part = 'fleet') AS in_range,
    count_if(part = 'measurements')::BIGINT AS measurement_rows,
    count_if(part = 'rejects')::BIGINT AS reject_rows,
    count_if(part = 'gaps')::BIGINT AS gap_rows
FROM (
    WITH turbines AS (SELECT * FROM numbered)
    SELECT turbine_id, 'fleet' AS part FROM turbines
    UNION ALL SELECT turbine_id, 'measurements' FROM ({{silver_measurements}})
    UNION ALL SELECT turbine_id, 'rejects' FROM ({{rejected_rows}})
    UNION ALL SELECT turbine_id, 'gaps' FROM ({{silver_gaps}})
)
WHERE turbine_id IS NOT NULL
GROUP BY turbine_id
