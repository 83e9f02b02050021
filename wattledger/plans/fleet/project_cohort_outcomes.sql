-- The last stage of the generators that were once planned, by technology and first planned year.
WITH listings AS (FROM @listings),
announced AS (SELECT DISTINCT ON (plant_id, generator_id) * FROM listings WHERE stage = 'planned' ORDER BY report_date),
ended AS (SELECT plant_id, generator_id, arg_max(stage, report_date) AS outcome FROM listings GROUP BY ALL),
outcomes AS (
    SELECT technology, year(report_date)::INTEGER AS cohort_year, outcome, count(*) AS projects,
           coalesce(sum(capacity_mw), 0) AS capacity_mw
    FROM announced JOIN ended USING (plant_id, generator_id) GROUP BY ALL
)
SELECT *, projects / sum(projects) OVER (PARTITION BY technology, cohort_year) AS share FROM outcomes
