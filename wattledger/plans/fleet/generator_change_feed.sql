-- The listings that differ from the generator's previous one.
WITH listings AS (FROM @listings)
SELECT later.plant_id, later.generator_id, later.report_date, earlier.report_date AS previous_report,
       later.entity_id IS DISTINCT FROM earlier.entity_id AS owner_changed,
       later.plant_name IS DISTINCT FROM earlier.plant_name AS name_changed,
       later.stage IS DISTINCT FROM earlier.stage AS stage_changed,
       later.capacity_mw IS DISTINCT FROM earlier.capacity_mw AS capacity_changed,
       earlier.capacity_mw AS old_capacity_mw, later.capacity_mw AS new_capacity_mw
FROM listings AS later ASOF JOIN listings AS earlier
  ON later.plant_id = earlier.plant_id AND later.generator_id = earlier.generator_id
    AND later.report_date > earlier.report_date
WHERE owner_changed OR name_changed OR stage_changed OR capacity_changed
