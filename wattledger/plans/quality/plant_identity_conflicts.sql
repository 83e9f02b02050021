-- The names, states and owners on which a plant's register and its latest return disagree.
WITH returned AS (
    SELECT DISTINCT ON (plant_id) plant_id, plant_name, coalesce(standard_state, state) AS state,
           @whole_number(operator_id) AS entity_id
    FROM @current_rows LEFT JOIN state_names ON raw_state = state
    WHERE valid_year IS NOT NULL ORDER BY valid_year DESC, record_id DESC
), fields AS (
    SELECT plant_id, unnest(['name', 'state', 'owner']) AS field,
           unnest([registered.plant_name, registered.state, registered.entity_id::VARCHAR]) AS in_register,
           unnest([returned.plant_name, returned.state, returned.entity_id::VARCHAR]) AS in_return
    FROM @plant_registry AS registered JOIN returned USING (plant_id)
)
FROM fields
WHERE in_register != '.' AND in_return != '.'
  AND regexp_extract_all(lower(in_register), '[\pL\pN]+') != regexp_extract_all(lower(in_return), '[\pL\pN]+')
