-- The wide rows below the header of each loaded production workbook.
WITH headers AS (
    SELECT path, list(name ORDER BY column_index) AS names FROM @normalise_production_headers GROUP BY path
),
texts AS (
    SELECT DISTINCT path, string_split(path, '/')[-1] AS file, row_index,
           cells[list_position(names, 'PLANT ID')] AS plant_id,
           cells[list_position(names, 'COMBINED HEAT AND POWER PLANT')] AS combined_heat_and_power_plant,
           cells[list_position(names, 'NUCLEAR UNIT ID')] AS nuclear_unit_id,
           cells[list_position(names, 'PLANT NAME')] AS plant_name,
           cells[list_position(names, 'OPERATOR NAME')] AS operator_name,
           cells[list_position(names, 'OPERATOR ID')] AS operator_id,
           cells[list_position(names, 'STATE')] AS state,
           cells[list_position(names, 'CENSUS REGION')] AS census_region,
           cells[list_position(names, 'NERC REGION')] AS nerc_region,
           cells[list_position(names, 'RESERVED')] AS reserved,
           cells[list_position(names, 'NAICS CODE')] AS naics_code,
           cells[list_position(names, 'SECTOR NUMBER')] AS sector_number,
           cells[list_position(names, 'SECTOR NAME')] AS sector_name,
           cells[list_position(names, 'REPORTED PRIME MOVER')] AS reported_prime_mover,
           cells[list_position(names, 'REPORTED FUEL TYPE CODE')] AS reported_fuel_type_code,
           cells[list_position(names, 'MER FUEL TYPE CODE')] AS mer_fuel_type_code,
           cells[list_position(names, 'BALANCING AUTHORITY CODE')] AS balancing_authority_code,
           cells[list_position(names, 'RESPONDENT FREQUENCY')] AS respondent_frequency,
           cells[list_position(names, 'PHYSICAL UNIT LABEL')] AS physical_unit_label,
           cells[list_position(names, 'QUANTITY JAN')] AS quantity_jan,
           cells[list_position(names, 'QUANTITY FEB')] AS quantity_feb,
           cells[list_position(names, 'QUANTITY MAR')] AS quantity_mar,
           cells[list_position(names, 'QUANTITY APR')] AS quantity_apr,
           cells[list_position(names, 'QUANTITY MAY')] AS quantity_may,
           cells[list_position(names, 'QUANTITY JUN')] AS quantity_jun,
           cells[list_position(names, 'QUANTITY JUL')] AS quantity_jul,
           cells[list_position(names, 'QUANTITY AUG')] AS quantity_aug,
           cells[list_position(names, 'QUANTITY SEP')] AS quantity_sep,
           cells[list_position(names, 'QUANTITY OCT')] AS quantity_oct,
           cells[list_position(names, 'QUANTITY NOV')] AS quantity_nov,
           cells[list_position(names, 'QUANTITY DEC')] AS quantity_dec,
           cells[list_position(names, 'TOT MMBTU JAN')] AS tot_mmbtu_jan,
           cells[list_position(names, 'TOT MMBTU FEB')] AS tot_mmbtu_feb,
           cells[list_position(names, 'TOT MMBTU MAR')] AS tot_mmbtu_mar,
           cells[list_position(names, 'TOT MMBTU APR')] AS tot_mmbtu_apr,
           cells[list_position(names, 'TOT MMBTU MAY')] AS tot_mmbtu_may,
           cells[list_position(names, 'TOT MMBTU JUN')] AS tot_mmbtu_jun,
           cells[list_position(names, 'TOT MMBTU JUL')] AS tot_mmbtu_jul,
           cells[list_position(names, 'TOT MMBTU AUG')] AS tot_mmbtu_aug,
           cells[list_position(names, 'TOT MMBTU SEP')] AS tot_mmbtu_sep,
           cells[list_position(names, 'TOT MMBTU OCT')] AS tot_mmbtu_oct,
           cells[list_position(names, 'TOT MMBTU NOV')] AS tot_mmbtu_nov,
           cells[list_position(names, 'TOT MMBTU DEC')] AS tot_mmbtu_dec,
           cells[list_position(names, 'ELEC MMBTU JAN')] AS elec_mmbtu_jan,
           cells[list_position(names, 'ELEC MMBTU FEB')] AS elec_mmbtu_feb,
           cells[list_position(names, 'ELEC MMBTU MAR')] AS elec_mmbtu_mar,
           cells[list_position(names, 'ELEC MMBTU APR')] AS elec_mmbtu_apr,
           cells[list_position(names, 'ELEC MMBTU MAY')] AS elec_mmbtu_may,
           cells[list_position(names, 'ELEC MMBTU JUN')] AS elec_mmbtu_jun,
           cells[list_position(names, 'ELEC MMBTU JUL')] AS elec_mmbtu_jul,
           cells[list_position(names, 'ELEC MMBTU AUG')] AS elec_mmbtu_aug,
           cells[list_position(names, 'ELEC MMBTU SEP')] AS elec_mmbtu_sep,
           cells[list_position(names, 'ELEC MMBTU OCT')] AS elec_mmbtu_oct,
           cells[list_position(names, 'ELEC MMBTU NOV')] AS elec_mmbtu_nov,
           cells[list_position(names, 'ELEC MMBTU DEC')] AS elec_mmbtu_dec,
           cells[list_position(names, 'NETGEN JAN')] AS netgen_jan,
           cells[list_position(names, 'NETGEN FEB')] AS netgen_feb,
           cells[list_position(names, 'NETGEN MAR')] AS netgen_mar,
           cells[list_position(names, 'NETGEN APR')] AS netgen_apr,
           cells[list_position(names, 'NETGEN MAY')] AS netgen_may,
           cells[list_position(names, 'NETGEN JUN')] AS netgen_jun,
           cells[list_position(names, 'NETGEN JUL')] AS netgen_jul,
           cells[list_position(names, 'NETGEN AUG')] AS netgen_aug,
           cells[list_position(names, 'NETGEN SEP')] AS netgen_sep,
           cells[list_position(names, 'NETGEN OCT')] AS netgen_oct,
           cells[list_position(names, 'NETGEN NOV')] AS netgen_nov,
           cells[list_position(names, 'NETGEN DEC')] AS netgen_dec,
           cells[list_position(names, 'GROSSGEN JAN')] AS grossgen_jan,
           cells[list_position(names, 'GROSSGEN FEB')] AS grossgen_feb,
           cells[list_position(names, 'GROSSGEN MAR')] AS grossgen_mar,
           cells[list_position(names, 'GROSSGEN APR')] AS grossgen_apr,
           cells[list_position(names, 'GROSSGEN MAY')] AS grossgen_may,
           cells[list_position(names, 'GROSSGEN JUN')] AS grossgen_jun,
           cells[list_position(names, 'GROSSGEN JUL')] AS grossgen_jul,
           cells[list_position(names, 'GROSSGEN AUG')] AS grossgen_aug,
           cells[list_position(names, 'GROSSGEN SEP')] AS grossgen_sep,
           cells[list_position(names, 'GROSSGEN OCT')] AS grossgen_oct,
           cells[list_position(names, 'GROSSGEN NOV')] AS grossgen_nov,
           cells[list_position(names, 'GROSSGEN DEC')] AS grossgen_dec,
           cells[list_position(names, 'TOTAL FUEL CONSUMPTION QUANTITY')] AS total_fuel_consumption_quantity,
           cells[list_position(names, 'ELEC FUEL CONSUMPTION QUANTITY')] AS elec_fuel_consumption_quantity,
           cells[list_position(names, 'TOTAL FUEL CONSUMPTION MMBTU')] AS total_fuel_consumption_mmbtu,
           cells[list_position(names, 'ELEC FUEL CONSUMPTION MMBTU')] AS elec_fuel_consumption_mmbtu,
           cells[list_position(names, 'NET GENERATION (MEGAWATTHOURS)')] AS net_generation_mwh,
           cells[list_position(names, 'YEAR')] AS year
    FROM production_sheet_rows JOIN @locate_production_headers USING (path, sheet_index) JOIN headers USING (path)
    WHERE row_index > header_row
)
SELECT * REPLACE (@whole_number(plant_id) AS plant_id) FROM texts
