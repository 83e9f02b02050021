-- The distinct descriptions of plants on the sheets of the files that are not superseded.
WITH production_reports AS (SELECT path || ':' || row_index AS record_id, * FROM @stage_production_sheets)
SELECT DISTINCT plant_id, combined_heat_and_power_plant, nuclear_unit_id, plant_name, operator_name, operator_id, state,
       census_region, nerc_region, reserved, naics_code, sector_number, sector_name, reported_prime_mover,
       reported_fuel_type_code, mer_fuel_type_code, balancing_authority_code, respondent_frequency, physical_unit_label
FROM @current_rows
