-- What the generator stream has stored once it has seen every row.
SELECT plant_id, generator_id, record_id, report_date, stage, status, capacity_mw FROM @generator_master
