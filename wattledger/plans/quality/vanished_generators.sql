-- The generators whose last listing is older than the latest report.
WITH listings AS (FROM @listings),
last_listings AS (SELECT DISTINCT ON (plant_id, generator_id) * FROM listings ORDER BY report_date DESC),
latest AS (SELECT max(report_date) FROM listings)
SELECT plant_id, generator_id, report_date AS last_report,
       date_diff('month', report_date, (FROM latest))::INTEGER AS months_missing, stage, capacity_mw,
       coalesce(fate, 'dropped') AS fate
FROM last_listings
LEFT JOIN (SELECT DISTINCT plant_id, generator_id, 'stale' AS fate FROM @latest_records) USING (plant_id, generator_id)
WHERE report_date < (FROM latest)
