-- needs: gold_power_anomalies
SELECT gold_power_anomalies.*, observed_count, rejected_count, superseded_count, gap_count
FROM gold_power_anomalies
JOIN gold_power_summary USING (window_start, turbine_id)
