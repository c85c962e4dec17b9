SELECT
    turbine_id AS raw_turbine_id,
    count(*) AS approx_row_count,
    (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM turbine_raw
WHERE turbine_id IS NOT NULL
GROUP BY turbine_id
QUALIFY 50 * approx_row_count >= total_rows
