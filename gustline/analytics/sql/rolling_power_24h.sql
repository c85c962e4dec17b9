-- needs: archive
SELECT
    own.turbine_id,
    own.timestamp,
    count(past.power_output) AS observed_count,
    min(past.power_output) AS min_power_output_mw,
    max(past.power_output) AS max_power_output_mw,
    avg(past.power_output) AS avg_power_output_mw,
    max(own.power_output - past.power_output)
        FILTER (past.timestamp = own.timestamp - INTERVAL 1 HOUR) AS power_change_mw
FROM archive AS own
JOIN archive AS past
    ON past.turbine_id = own.turbine_id
    AND past.timestamp BETWEEN own.timestamp - INTERVAL 23 HOUR AND own.timestamp
GROUP BY ALL
