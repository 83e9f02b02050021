-- The generators and capacity that passed from one owner to another with each report.
WITH owned AS (FROM @listings WHERE entity_id IS NOT NULL)
SELECT later.report_date, earlier.entity_id AS seller_id, later.entity_id AS buyer_id, count(*) AS generators,
       count(DISTINCT later.plant_id) AS plants, coalesce(sum(later.capacity_mw), 0) AS capacity_mw
FROM owned AS later ASOF JOIN owned AS earlier
  ON later.plant_id = earlier.plant_id AND later.generator_id = earlier.generator_id
    AND later.report_date > earlier.report_date
WHERE later.entity_id != earlier.entity_id
GROUP BY ALL
