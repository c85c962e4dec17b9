-- needs: landed_lines
WITH headers AS (
    SELECT
        *, ['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output'] AS expected
    FROM landed_lines
    WHERE line_no = 1
)
SELECT
    file_path,
    modified_at,
    coalesce(array_to_string([name FOR name IN expected IF name NOT IN fields], ','), '')
        AS missing_columns,
    coalesce(array_to_string([name FOR name IN fields IF name NOT IN expected], ','), '')
        AS unknown_columns,
    [name FOR name IN fields IF name IN expected] <> [name FOR name IN expected IF name IN fields]
        AS is_reordered,
    coalesce(fields <> lag(fields) OVER (PARTITION BY file_path ORDER BY modified_at), false)
        AS header_changed
FROM headers
