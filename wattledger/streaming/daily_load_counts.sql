-- The snapshot rows loaded on each day, with repeats, late reports and unusable rows.
SELECT load_day, received, count(*) AS records, count(*) FILTER (load_day - report_date > 62) AS late_records,
       count(*) FILTER (
           plant_id IS NULL OR plant_name IS NULL OR generator_id IS NULL OR report_date IS NULL
       ) AS unusable_records
FROM (SELECT *, loaded_at::DATE AS load_day FROM @snapshot_records)
JOIN (SELECT loaded_at::DATE AS load_day, count(*) AS received FROM generator_snapshots GROUP BY ALL) USING (load_day)
GROUP BY ALL
