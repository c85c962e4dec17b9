-- needs: archived_values
WITH estimates AS (
    SELECT
        own.turbine_id, own.timestamp, own.field_name, own.reading,
        quantile_disc(other.reading, 0.5) AS middle,
        avg(sin(radians(other.reading - own.reading))) AS sideways,
        avg(cos(radians(other.reading - own.reading))) AS along
    FROM archived_values AS own
    JOIN archived_values AS other USING (turbine_id, measurement_date, field_name)
    WHERE other.timestamp <> own.timestamp
    GROUP BY ALL
), errors AS (
    SELECT *, abs(if(
        field_name = 'wind_direction', degrees(atan2(sideways, along)), middle - reading
    )) AS miss
    FROM estimates
    WHERE field_name <> 'wind_direction' OR sqrt(sideways ** 2 + along ** 2) >= 1e-6
)
SELECT
    field_name,
    hour(timestamp)::INTEGER AS hour_of_day,
    count(*) AS tested_count,
    avg(miss) AS mean_abs_error,
    max(miss) AS max_abs_error
FROM errors
GROUP BY ALL
