-- needs: archive
SELECT turbine_id, timestamp, measurement_date, power_output AS power_output_mw
FROM archive
WHERE power_output IS NOT NULL
