-- Each snapshot record with every rule that it breaks.
WITH checked AS (
    SELECT record_id, file,
           plant_id IS NULL OR plant_name IS NULL OR generator_id IS NULL AS missing_key,
           report_date IS NULL AS undated_file,
           plant_state IS NOT NULL
               AND NOT EXISTS (FROM state_names WHERE plant_state IN (raw_state, standard_state)) AS unknown_state,
           energy_source_code IS NOT NULL
             AND NOT EXISTS (FROM energy_codes WHERE code = energy_source_code) AS unknown_source,
           capacity_mw IS NULL OR capacity_mw <= 0 AS bad_capacity,
           abs(latitude) > 90 OR abs(longitude) > 180 OR (latitude = 0 AND longitude = 0)
               OR (latitude IS NULL) <> (longitude IS NULL) AS bad_position,
           list_bool_or(list_transform(
               [(operating_year, operating_month, online_on),
                (planned_operation_year, planned_operation_month, planned_on),
                (planned_retirement_year, planned_retirement_month, retire_on)],
               lambda pair: pair[3] IS NULL AND coalesce(pair[1], pair[2]) IS NOT NULL
                            AND (pair[1] = ' ' AND pair[2] = ' ') IS NOT TRUE)) AS bad_month,
           retire_on < online_on AS retired_before_start
    FROM @snapshot_records
)
SELECT record_id, rule, file FROM checked UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (record_id, file))))
WHERE broken
