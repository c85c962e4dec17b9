-- needs: checked_rows
WITH arrivals AS (
    SELECT
        turbine_id,
        (epoch_us(ingestion_timestamp) - epoch_us(timestamp)) / 3600e6 AS hours,
        timestamp < max(timestamp) OVER (
            PARTITION BY turbine_id ORDER BY epoch_us(ingestion_timestamp)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS is_out_of_order
    FROM checked_rows
    WHERE len(codes) = 0
)
SELECT
    turbine_id,
    count(*) AS row_count,
    list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_lag_hours,
    list(hours ORDER BY hours)[(95 * count(*) + 99) // 100] AS p95_lag_hours,
    max(hours) AS max_lag_hours,
    count(*) FILTER (is_out_of_order) AS out_of_order_rows
FROM arrivals
GROUP BY turbine_id
