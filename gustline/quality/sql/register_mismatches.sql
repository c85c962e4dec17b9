-- needs: checked_rows
WITH ids AS (
    SELECT turbine_id FROM turbines
    UNION
    SELECT turbine_id FROM checked_rows WHERE turbine_id IS NOT NULL
)
SELECT
    turbine_id,
    count(codes) AS raw_rows,
    count(*) FILTER (len(codes) = 0 OR codes = ['invalid_turbine_id']) AS usable_rows,
    max(ingestion_timestamp) AS last_ingested_at,
    CASE
        WHEN usable_rows > 0 THEN 'unlisted'
        WHEN raw_rows = 0 THEN 'never_sent'
        ELSE 'never_valid'
    END AS finding
FROM ids
LEFT JOIN checked_rows USING (turbine_id)
GROUP BY turbine_id
HAVING (usable_rows = 0) = (turbine_id IN (SELECT turbine_id FROM turbines))
