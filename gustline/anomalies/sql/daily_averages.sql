-- needs: archive
SELECT measurement_date, turbine_id, count(*) AS observed_count, avg(power_output) AS own
FROM archive
WHERE power_output IS NOT NULL
GROUP BY ALL
