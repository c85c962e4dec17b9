-- needs: daily_averages
WITH sigmas AS (
    SELECT unnest([1.0, 1.5, 2.0, 2.5, 3.0]::DOUBLE[]) AS sigma
), compared AS (
    SELECT *, avg(own) OVER peers AS mean, stddev_samp(own) OVER peers AS deviation
    FROM daily_averages
    WINDOW peers AS (PARTITION BY measurement_date)
), flags AS (
    SELECT sigma, turbine_id, measurement_date AS inspected_on
    FROM sigmas
    LEFT JOIN compared ON deviation > 0 AND abs(own - mean) > sigma * deviation
), counted AS (
    SELECT
        sigma,
        count(DISTINCT (turbine_id, inspected_on)) FILTER (turbine_id IS NOT NULL) AS flagged_days,
        count(*) FILTER (fault_found) AS true_positives,
        count(*) FILTER (NOT fault_found) AS false_positives,
        (SELECT count(*) FROM inspections WHERE fault_found) AS faulty,
        (SELECT count(*) FROM inspections WHERE NOT fault_found) AS sound
    FROM flags
    LEFT JOIN inspections USING (turbine_id, inspected_on)
    GROUP BY sigma
)
SELECT
    sigma, flagged_days, true_positives, false_positives,
    faulty - true_positives AS false_negatives,
    sound - false_positives AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS flag_precision,
    true_positives / nullif(faulty, 0) AS fault_recall
FROM counted
