-- The named readings of the files that are not superseded.
FROM @named_readings WHERE file NOT IN (SELECT file FROM @release_verdicts WHERE verdict = 'superseded')
