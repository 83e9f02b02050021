-- One decoded row per generator.
SELECT plant_id, generator_id, record_id, report_date, stage, status, plant_name, entity_id,
       coalesce(standard_state, plant_state) AS state, balancing_authority_code, technology,
       description AS energy_source, source_group, capacity_mw, latitude, longitude, online_on, planned_on, retire_on
FROM @latest_records
LEFT JOIN state_names ON raw_state = plant_state
LEFT JOIN (SELECT DISTINCT ON (code) * FROM energy_codes ORDER BY ordinal DESC) ON code = energy_source_code
QUALIFY record_id = max(record_id) OVER (PARTITION BY plant_id, generator_id)
