-- Every line of every file version, numbered from 1 and split into fields. An empty one has none.
WITH files AS (
    SELECT
        file_path,
        timezone('UTC', modified_at) AS modified_at,
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM landing_files
)
SELECT
    file_path,
    modified_at,
    line_no,
    if(line = '', [], list_transform(
        regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1), lambda field: trim(field, '"')
    )) AS fields
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
