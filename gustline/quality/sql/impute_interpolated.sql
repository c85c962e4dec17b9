-- needs: archive
WITH cells AS (
    SELECT
        turbine_id, timestamp,
        epoch(timestamp) / 3600 AS hour,
        unnest(['speed', 'direction', 'power']) AS field,
        unnest([wind_speed, wind_direction, power_output]) AS value
    FROM archive
), known AS (
    SELECT * FROM cells WHERE value IS NOT NULL
), lines AS (
    SELECT
        cell.turbine_id, cell.timestamp, cell.field,
        earlier.value + (cell.hour - earlier.hour) / (later.hour - earlier.hour) * if(
            cell.field = 'direction',
            (later.value - earlier.value + 540) % 360 - 180,
            later.value - earlier.value
        ) AS on_line,
        if(cell.field = 'direction', round((on_line + 360) % 360, 6) % 360, on_line) AS fill
    FROM cells AS cell
    ASOF JOIN known AS earlier
        ON earlier.turbine_id = cell.turbine_id AND earlier.field = cell.field
        AND cell.hour > earlier.hour
    ASOF JOIN known AS later
        ON later.turbine_id = cell.turbine_id AND later.field = cell.field
        AND cell.hour < later.hour
    WHERE cell.value IS NULL AND cell.hour - earlier.hour <= 3 AND later.hour - cell.hour <= 3
)
SELECT
    turbine_id, timestamp,
    max(coalesce(value, fill)) FILTER (field = 'speed') AS wind_speed,
    max(coalesce(value, fill)) FILTER (field = 'direction') AS wind_direction,
    max(coalesce(value, fill)) FILTER (field = 'power') AS power_output,
    count(fill) FILTER (field = 'speed') > 0 AS wind_speed_was_imputed,
    count(fill) FILTER (field = 'direction') > 0 AS wind_direction_was_imputed,
    count(fill) FILTER (field = 'power') > 0 AS power_output_was_imputed
FROM cells
LEFT JOIN lines USING (turbine_id, timestamp, field)
GROUP BY turbine_id, timestamp
