-- The published inventory: every distinct latest row of a generator, once per matching energy code.
WITH reported AS (
    SELECT DISTINCT entity_name AS utility_name, plant_id, plant_name,
           coalesce(standard_state, plant_state) AS state, county, balancing_authority_code, sector, unit_code,
           technology, generator_id, nameplate_capacity_mw, dc_net_capacity_mw, net_summer_capacity_mw,
           net_winter_capacity_mw, description AS prime_mover, source_group AS prime_mover_group,
           status, latitude, longitude, report_date AS last_status_date, file, entity_id,
           [operating_year, operating_month] AS operating,
           [planned_operation_year, planned_operation_month] AS planned,
           [planned_retirement_year, planned_retirement_month] AS retirement
    FROM @latest_records
    LEFT JOIN state_names ON raw_state = plant_state
    LEFT JOIN energy_codes ON code IS NOT DISTINCT FROM energy_source_code
),
spelled AS (
    SELECT * EXCLUDE (entity_id, operating, planned, retirement),
           list_transform([if(list_count(operating) = 0, planned, operating), retirement], lambda pair:
               CASE WHEN list_count(pair) = 0 OR (pair[1] = ' ' AND pair[2] = ' ') THEN NULL
                    ELSE coalesce(pair[1], 'nan') || '-' || coalesce(pair[2], 'nan') || '-01' END) AS texts
    FROM reported
)
SELECT * EXCLUDE (texts), texts[1] AS operating_year_month, texts[2] AS planned_retirement_year_month FROM spelled
