-- needs: gold_power_summary
SELECT
    window_start, window_end, turbine_id, observed_count,
    rejected_count + superseded_count AS rejected_count,
    0 AS superseded_count,
    gap_count
FROM gold_power_summary
