-- Every reading whose three codes decode, superseded ones included, under its sensor name.
WITH fuels AS (SELECT DISTINCT ON (code) code, description AS fuel FROM energy_codes ORDER BY ordinal DESC),
movers AS (SELECT DISTINCT ON (code) code, description AS mover FROM mover_codes ORDER BY ordinal DESC),
classes AS (SELECT DISTINCT ON (code) code, description AS mer FROM mer_codes ORDER BY ordinal DESC),
readings AS (
    SELECT record_id, file, plant_id, make_date(@valid_year(year), month, 1) AS measured_on, fuel, mover, mer, metric,
           coalesce(nullif(nuclear_unit_id, '.'), '') AS unit, value
    FROM (SELECT DISTINCT * FROM production_reports)
    JOIN @month_cells USING (record_id, file)
    JOIN (VALUES ('netgen', 'Generation'), ('grossgen', 'Gross Generation'),
                 ('elec_mmbtu', 'Quantity Consumed For Electricity'), ('tot_mmbtu', 'Total Fuel Consumed')
         ) AS metrics(family, metric) USING (family)
    JOIN fuels ON fuels.code = reported_fuel_type_code AND fuels.code <> '   '
    JOIN movers ON movers.code = reported_prime_mover
    JOIN classes ON classes.code = mer_fuel_type_code
)
SELECT *,
       fuel || ' - ' || mover || ' - ' || mer || ' - ' || metric || if(unit = '', '', ' Unit ' || unit) AS sensor_name
FROM readings
WHERE plant_id IS NOT NULL AND measured_on IS NOT NULL AND value IS NOT NULL AND sensor_name IS NOT NULL
