-- The numbers in the current rows' published metrics, dated and with their raw codes.
SELECT record_id, metric, make_date(valid_year, month, 1) AS measured_on, plant_id,
       reported_fuel_type_code AS fuel_code, reported_prime_mover AS mover_code, mer_fuel_type_code AS mer_code,
       coalesce(nullif(nuclear_unit_id, '.'), '') AS unit, file, value
FROM @current_rows
JOIN @month_cells USING (record_id, file)
JOIN (VALUES ('netgen', 'generation'), ('grossgen', 'gross-generation'),
             ('elec_mmbtu', 'quantity-consumed-electricity'), ('tot_mmbtu', 'total-fuel-consumed')
     ) AS metrics(family, metric) USING (family)
WHERE plant_id IS NOT NULL AND valid_year IS NOT NULL AND reported_fuel_type_code IS DISTINCT FROM '   '
  AND value IS NOT NULL
