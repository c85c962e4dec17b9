-- needs: daily_verdicts
WITH in_time AS (
    SELECT *
    FROM turbine_raw
    WHERE timezone('UTC', ingestion_timestamp) < try_cast(timestamp AS DATE) + INTERVAL 48 HOUR
), early AS (
    WITH turbine_raw AS (SELECT * FROM in_time)
    SELECT * FROM ({{daily_verdicts}})
)
SELECT
    window_start,
    turbine_id,
    coalesce(early.observed_count, 0) AS early_observed_count,
    coalesce(late.observed_count, 0) AS final_observed_count,
    early.avg_power_output_mw AS early_avg_power_output_mw,
    late.avg_power_output_mw AS final_avg_power_output_mw,
    coalesce(early.is_anomaly, false) AS early_is_anomaly,
    coalesce(late.is_anomaly, false) AS final_is_anomaly
FROM early
FULL JOIN daily_verdicts AS late USING (window_start, turbine_id)
WHERE early_observed_count <> final_observed_count
    OR early_is_anomaly <> final_is_anomaly
    OR abs(early_avg_power_output_mw - final_avg_power_output_mw) > 1e-9
