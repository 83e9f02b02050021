-- Each calendar month's mean share of a plant's output in its full years.
WITH shares AS (
    SELECT plant_id, month(measured_on)::INTEGER AS month, net_mwh / sum(net_mwh) OVER plant_year AS share
    FROM @plant_monthly_totals
    WINDOW plant_year AS (PARTITION BY plant_id, year(measured_on))
    QUALIFY count(net_mwh) OVER plant_year = 12 AND min(net_mwh) OVER plant_year >= 0
      AND sum(net_mwh) OVER plant_year > 0
)
SELECT plant_id, month, avg(share) AS mean_share, count(*)::INTEGER AS years FROM shares GROUP BY ALL
