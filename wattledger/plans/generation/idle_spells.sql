-- The runs of three or more consecutive months in which a plant reported no positive generation.
WITH reported AS (
    SELECT plant_id, measured_on, NOT bool_or(value > 0) AS idle FROM @described_series WHERE metric = 'Generation'
    GROUP BY ALL
),
spells AS (
    SELECT plant_id, min(measured_on) AS first_month, max(measured_on) AS last_month, count(*)::INTEGER AS months
    FROM (
        SELECT *, measured_on - to_months(row_number() OVER (PARTITION BY plant_id ORDER BY measured_on)) AS spell
        FROM reported WHERE idle
    )
    GROUP BY plant_id, spell HAVING count(*) >= 3
)
SELECT *, EXISTS (
    FROM reported WHERE reported.plant_id = spells.plant_id AND measured_on = last_month + INTERVAL 1 MONTH
) AS resumed
FROM spells
