-- The owners' shares of operating capacity in each balancing authority.
WITH holdings AS (
    SELECT balancing_authority_code, entity_id, sum(capacity_mw) AS owned_mw,
           sum(capacity_mw) / sum(sum(capacity_mw)) OVER (PARTITION BY balancing_authority_code) AS share
    FROM @generator_master
    WHERE stage = 'operating' AND entity_id IS NOT NULL AND balancing_authority_code IS NOT NULL AND capacity_mw > 0
    GROUP BY balancing_authority_code, entity_id
)
SELECT balancing_authority_code, sum(owned_mw) AS capacity_mw, count(*) AS owners, 10000 * sum(share * share) AS hhi,
       first(entity_id ORDER BY round(owned_mw, 3) DESC, entity_id) AS top_entity_id,
       first(share ORDER BY round(owned_mw, 3) DESC, entity_id) AS top_share
FROM holdings GROUP BY balancing_authority_code
