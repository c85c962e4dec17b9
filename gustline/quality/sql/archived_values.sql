-- needs: archive
-- One row per reading that isn't null.
UNPIVOT archive ON wind_speed, wind_direction, power_output INTO NAME field_name VALUE reading
