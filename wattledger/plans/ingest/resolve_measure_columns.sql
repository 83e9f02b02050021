-- What each kept production column holds, going by its name.
WITH named AS (
    SELECT path, column_index, name,
           CASE WHEN contains(name, 'TOT MMBTU') THEN 'total-fuel-consumed'
                WHEN contains(name, 'ELEC MMBTU') THEN 'quantity-consumed-electricity'
                WHEN contains(name, 'GROSSGEN') THEN 'gross-generation'
                WHEN contains(name, 'NETGEN') THEN 'generation' END AS metric,
           list_position(
               ['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'],
               string_split(name, ' ')[-1]
           ) AS month
    FROM @normalise_production_headers WHERE kept
)
SELECT path, column_index, name,
       CASE WHEN name IN (
                'PLANT ID', 'COMBINED HEAT AND POWER PLANT', 'NUCLEAR UNIT ID', 'PLANT NAME', 'OPERATOR NAME',
                'OPERATOR ID', 'STATE', 'CENSUS REGION', 'NERC REGION', 'RESERVED', 'NAICS CODE', 'SECTOR NUMBER',
                'SECTOR NAME', 'REPORTED PRIME MOVER', 'REPORTED FUEL TYPE CODE', 'MER FUEL TYPE CODE',
                'BALANCING AUTHORITY CODE', 'RESPONDENT FREQUENCY', 'PHYSICAL UNIT LABEL', 'YEAR'
            ) THEN 'descriptive'
            WHEN name IN (
                'TOTAL FUEL CONSUMPTION QUANTITY', 'ELEC FUEL CONSUMPTION QUANTITY', 'TOTAL FUEL CONSUMPTION MMBTU',
                'ELEC FUEL CONSUMPTION MMBTU', 'NET GENERATION (MEGAWATTHOURS)'
            ) THEN 'annual_total'
            WHEN metric IS NULL THEN 'other'
            WHEN month IS NULL THEN 'undated'
            ELSE 'measure' END AS role,
       metric, month
FROM named
