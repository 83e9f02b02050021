-- The published inventory of the rows on the loaded register sheets.
WITH generator_snapshots AS (FROM @stage_generator_sheets)
FROM @generator_inventory
