-- needs: judged_summary
SELECT
    window_start,
    count(*) AS turbine_count,
    sum(observed_count)::BIGINT AS observed_count,
    sum(rejected_count)::BIGINT AS rejected_count,
    sum(superseded_count)::BIGINT AS superseded_count,
    sum(gap_count)::BIGINT AS gap_count,
    count(*) FILTER (evaluation_status = 'evaluated') AS evaluated_turbines,
    count(*) FILTER (is_anomaly AND avg_power_output_mw < lower_threshold_mw) AS low_anomalies,
    count(*) FILTER (is_anomaly AND avg_power_output_mw > upper_threshold_mw) AS high_anomalies,
    any_value(farm_mean_power_output_mw) AS farm_mean_power_output_mw,
    any_value(farm_stddev_power_output_mw) AS farm_stddev_power_output_mw
FROM judged_summary
GROUP BY window_start
