-- Capacity that starts and retires per energy group and year.
WITH fleet AS (
    FROM @generator_master
    WHERE stage IN ('operating', 'planned', 'retired') AND capacity_mw IS NOT NULL
      AND coalesce(online_on, planned_on) IS NOT NULL
),
events AS (
    SELECT source_group, year(coalesce(online_on, planned_on)) AS year, capacity_mw AS added FROM fleet
    UNION ALL BY NAME
    SELECT source_group, year(retire_on) AS year, capacity_mw AS retired FROM fleet WHERE retire_on IS NOT NULL
),
yearly AS (
    SELECT source_group, year::INTEGER AS year, count(added) AS additions, count(retired) AS retirements,
           coalesce(sum(added), 0) AS added_mw, coalesce(sum(retired), 0) AS retired_mw
    FROM events GROUP BY ALL
)
SELECT *, sum(added_mw) OVER so_far AS cumulative_added_mw, sum(retired_mw) OVER so_far AS cumulative_retired_mw
FROM yearly WINDOW so_far AS (PARTITION BY source_group ORDER BY year)
