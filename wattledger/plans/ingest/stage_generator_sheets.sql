-- The typed rows below the header of each loaded register sheet.
WITH sheet_rows AS (SELECT DISTINCT path, sheet_index, row_index, cells FROM generator_sheet_rows),
sheets AS (
    SELECT path, sheet_index, file, header_row, sheet_name IN ('Retired', 'Retired_PR') AS retired,
           list_transform(cells, lambda raw: regexp_replace(
               replace(if(retired AND raw IN ('Retirement Month', 'Retirement Year'), 'Planned ' || raw, raw),
                       chr(10), ''),
               '^[\s\pZ\x0b\x1c-\x1f\x85]+', '')) AS names
    FROM @route_generator_sheets JOIN sheet_rows USING (path, sheet_index)
    WHERE verdict = 'loaded' AND row_index = header_row
),
texts AS (
    SELECT file, row_index, retired,
           cells[list_position(names, 'Entity ID')] AS entity_id,
           cells[list_position(names, 'Entity Name')] AS entity_name,
           cells[list_position(names, 'Plant ID')] AS plant_id,
           cells[list_position(names, 'Plant Name')] AS plant_name,
           cells[list_position(names, 'Plant State')] AS plant_state,
           cells[list_position(names, 'County')] AS county,
           cells[list_position(names, 'Balancing Authority Code')] AS balancing_authority_code,
           cells[list_position(names, 'Sector')] AS sector,
           cells[list_position(names, 'Unit Code')] AS unit_code,
           cells[list_position(names, 'Technology')] AS technology,
           cells[list_position(names, 'Generator ID')] AS generator_id,
           cells[list_position(names, 'Energy Source Code')] AS energy_source_code,
           cells[list_position(names, 'Status')] AS status,
           cells[list_position(names, 'Nameplate Capacity (MW)')] AS nameplate_capacity_mw,
           cells[list_position(names, 'DC Net Capacity (MW)')] AS dc_net_capacity_mw,
           cells[list_position(names, 'Net Summer Capacity (MW)')] AS net_summer_capacity_mw,
           cells[list_position(names, 'Net Winter Capacity (MW)')] AS net_winter_capacity_mw,
           cells[list_position(names, 'Latitude')] AS latitude,
           cells[list_position(names, 'Longitude')] AS longitude,
           cells[list_position(names, 'Operating Month')] AS operating_month,
           cells[list_position(names, 'Operating Year')] AS operating_year,
           cells[list_position(names, 'Planned Operation Month')] AS planned_operation_month,
           cells[list_position(names, 'Planned Operation Year')] AS planned_operation_year,
           cells[list_position(names, 'Planned Retirement Month')] AS planned_retirement_month,
           cells[list_position(names, 'Planned Retirement Year')] AS planned_retirement_year
    FROM sheet_rows JOIN sheets USING (path, sheet_index) WHERE row_index > header_row
)
SELECT * EXCLUDE (retired) REPLACE (
    @whole_number(entity_id) AS entity_id,
    @whole_number(plant_id) AS plant_id,
    if(retired, '(OS) Out of service and NOT expected to return to service in next calendar year', status) AS status,
    @number(nameplate_capacity_mw) AS nameplate_capacity_mw,
    @number(dc_net_capacity_mw) AS dc_net_capacity_mw,
    @number(net_summer_capacity_mw) AS net_summer_capacity_mw,
    @number(net_winter_capacity_mw) AS net_winter_capacity_mw,
    @number(latitude) AS latitude,
    @number(longitude) AS longitude
)
FROM texts
