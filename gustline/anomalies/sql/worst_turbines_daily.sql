-- needs: daily_averages
WITH compared AS (
    SELECT *, round(avg(own) OVER (PARTITION BY farm_id, measurement_date) - own, 9) AS shortfall_mw
    FROM daily_averages
    JOIN turbines USING (turbine_id)
)
SELECT
    measurement_date,
    (row_number() OVER worst_first)::INTEGER AS shortfall_rank,
    turbine_id, farm_id, observed_count,
    own AS avg_power_output_mw,
    shortfall_mw
FROM compared
WHERE shortfall_mw > 0
WINDOW worst_first AS (PARTITION BY measurement_date ORDER BY shortfall_mw DESC, turbine_id)
QUALIFY shortfall_rank <= 10
