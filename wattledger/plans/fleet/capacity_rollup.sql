-- The fleet's totals by stage, state and energy group.
SELECT (3 - grouping(stage) - grouping(state) - grouping(source_group))::INTEGER AS level, stage, state, source_group,
       count(*) AS generators, count(DISTINCT plant_id) AS plants, coalesce(sum(capacity_mw), 0) AS capacity_mw
FROM @generator_master GROUP BY ROLLUP (stage, state, source_group)
