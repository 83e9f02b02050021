-- The generators that each district listed per stage and month, against its last report of that stage.
WITH listed AS (
    SELECT coalesce(string_split(file, '/')[-2], '') AS district, stage, report_date,
           count(DISTINCT (plant_id, generator_id)) AS generators
    FROM @snapshot_records
    WHERE plant_id IS NOT NULL AND plant_name IS NOT NULL AND generator_id IS NOT NULL AND report_date IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT district, stage, min(report_date) AS first_month,
           max(max(report_date)) OVER () AS last_month
    FROM listed GROUP BY district, stage
), months AS (
    SELECT district, stage, report_date, coalesce(listed.generators, 0) AS generators,
           lag(listed.generators IGNORE NULLS) OVER (PARTITION BY district, stage ORDER BY report_date) AS expected
    FROM (SELECT *, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS report_date FROM spans)
    LEFT JOIN listed USING (district, stage, report_date)
)
SELECT *, CASE WHEN generators = 0 THEN 'missing' WHEN generators < expected / 2 THEN 'short' ELSE 'ok' END AS verdict
FROM months
