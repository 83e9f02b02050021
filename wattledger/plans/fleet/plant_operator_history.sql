-- The runs of reported years in which a plant had the same operator.
WITH records AS (
    SELECT plant_id, valid_year AS year, operator_id, operator_name, record_id FROM @current_rows
    WHERE plant_id IS NOT NULL AND valid_year IS NOT NULL AND operator_id <> '.'
),
elected AS (
    SELECT plant_id, year, operator_id FROM records GROUP BY plant_id, year, operator_id
    QUALIFY row_number() OVER (PARTITION BY plant_id, year ORDER BY count(*) DESC, operator_id) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY plant_id ORDER BY year)
              - row_number() OVER (PARTITION BY plant_id, operator_id ORDER BY year) AS run
    FROM elected
)
SELECT plant_id, min(year) AS first_year, max(year) AS last_year, operator_id,
       arg_max(operator_name, record_id) AS operator_name,
       count(DISTINCT year)::INTEGER AS years, max(year) = max(max(year)) OVER (PARTITION BY plant_id) AS is_latest
FROM runs JOIN records USING (plant_id, year, operator_id)
GROUP BY plant_id, operator_id, run
