-- needs: gold_power_summary, gold_power_anomalies
-- The summary's rows with their verdicts.
SELECT gold_power_summary.*, z_score, is_anomaly, evaluation_status
FROM gold_power_summary
JOIN gold_power_anomalies USING (window_start, turbine_id)
