-- The plants that get a series file, even if it is to hold only a header.
SELECT DISTINCT plant_id FROM @current_rows
WHERE plant_id IS NOT NULL AND year IS DISTINCT FROM '.' AND reported_fuel_type_code IS DISTINCT FROM '   '
  AND record_id IN (SELECT record_id FROM @month_cells WHERE cell <> '.')
