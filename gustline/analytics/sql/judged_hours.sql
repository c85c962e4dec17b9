-- needs: archive
WITH winds AS (
    SELECT *, wind_speed BETWEEN coalesce(cut_in_speed, 5) AND coalesce(cut_out_speed, 20) AS is_good
    FROM archive
    JOIN turbines USING (turbine_id)
    LEFT JOIN turbine_limits USING (turbine_id)
)
SELECT
    *,
    CASE
        WHEN power_output > 0 THEN 'running'
        WHEN power_output = 0 AND is_good THEN 'standstill'
        WHEN power_output = 0 AND NOT is_good THEN 'weather'
    END AS state,
    avg(if(is_good, nullif(power_output, 0), NULL)) OVER (
        PARTITION BY coalesce(model, '(unknown)'), floor(2 * wind_speed)
    ) AS usual
FROM winds
