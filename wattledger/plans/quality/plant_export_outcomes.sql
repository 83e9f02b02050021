-- Where each plant's rows went on the way to its file.
WITH plants AS (
    SELECT plant_id, count(DISTINCT record_id) AS records FROM production_reports WHERE plant_id IS NOT NULL
    GROUP BY ALL
),
counted AS (
    SELECT *,
           (SELECT count(*) FROM @current_rows AS own WHERE own.plant_id = plants.plant_id) AS current_records,
           (SELECT count(*) FROM @monthly_readings AS own WHERE own.plant_id = plants.plant_id) AS readings,
           (SELECT count(*) FROM @monthly_series AS own WHERE own.plant_id = plants.plant_id) AS series_rows
    FROM plants
)
SELECT *, CASE WHEN series_rows > 0 THEN 'data' WHEN plant_id IN (FROM @reporting_plants) THEN 'header_only'
               WHEN current_records = 0 THEN 'superseded' ELSE 'no_values' END AS outcome
FROM counted
