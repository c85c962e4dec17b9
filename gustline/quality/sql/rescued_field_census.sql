WITH rescued AS (
    SELECT *, try_cast(_rescued_data AS JSON) AS document
    FROM turbine_raw
    WHERE trim(_rescued_data, ' ') <> ''
), named AS (
    SELECT *, unnest(
        if(json_type(document) = 'OBJECT', list_distinct(json_keys(document)), ['(unreadable)'])
    ) AS field_name
    FROM rescued
)
SELECT
    field_name,
    count(*) AS row_count,
    count(DISTINCT source_file) AS file_count,
    timezone('UTC', min(ingestion_timestamp)) AS first_seen_at,
    timezone('UTC', max(ingestion_timestamp)) AS last_seen_at,
    max(length(_rescued_data))::INTEGER AS max_text_length
FROM named
GROUP BY field_name
