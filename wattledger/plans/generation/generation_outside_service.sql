-- The months with output before a plant's first start or after its last retirement.
WITH service AS (
    SELECT plant_id, CASE WHEN count(online_on) = count(*) THEN min(online_on) END AS started,
           CASE WHEN count(retire_on) FILTER (stage = 'retired') = count(*) THEN max(retire_on) END AS ended
    FROM @generator_master WHERE stage IN ('operating', 'retired') GROUP BY plant_id
)
SELECT plant_id, measured_on, net_mwh,
       CASE WHEN measured_on < started THEN 'before_start'
            WHEN measured_on > ended THEN 'after_retirement' END AS finding,
       if(finding = 'before_start', started, ended) AS boundary
FROM @plant_monthly_totals JOIN service USING (plant_id) WHERE net_mwh > 0 AND finding IS NOT NULL
