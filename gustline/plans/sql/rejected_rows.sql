-- needs: checked_rows, ranked_copies, filled_winners
-- The three kinds of reject, with their list of codes.
SELECT *, 'invalid' AS kind FROM checked_rows WHERE len(codes) > 0
UNION ALL BY NAME
SELECT * REPLACE (['duplicate_turbine_hour'] AS codes), 'superseded' AS kind
FROM ranked_copies
WHERE copy_no > 1
UNION ALL BY NAME
SELECT
    * REPLACE (list_filter([
        if(speed IS NULL, 'missing_wind_speed', NULL),
        if(direction IS NULL, 'missing_wind_direction', NULL),
        if(power IS NULL, 'missing_power_output', NULL)
    ], lambda code: code IS NOT NULL) AS codes),
    'unfillable' AS kind
FROM filled_winners
WHERE speed + direction + power IS NULL
