-- How each generator's planned start month moved, and when it really started.
WITH listings AS (FROM @listings),
announcements AS (
    SELECT *, lag(planned_on) OVER (PARTITION BY plant_id, generator_id ORDER BY report_date) AS previous_plan
    FROM listings WHERE stage = 'planned' AND planned_on IS NOT NULL
),
projects AS (
    SELECT plant_id, generator_id, arg_min(planned_on, report_date) AS first_plan,
           arg_max(planned_on, report_date) AS last_plan,
           count(*) FILTER (planned_on <> previous_plan) AS revisions
    FROM announcements GROUP BY ALL
),
starts AS (
    SELECT plant_id, generator_id, arg_max(online_on, report_date) AS online_on FROM listings WHERE stage = 'operating'
    GROUP BY ALL
)
SELECT projects.*, date_diff('month', first_plan, last_plan)::INTEGER AS slip_months, online_on,
       date_diff('month', first_plan, online_on)::INTEGER AS delay_months
FROM projects LEFT JOIN starts USING (plant_id, generator_id)
