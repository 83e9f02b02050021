-- The mean of a group's distinct values, added as decimals where those can hold them.
CASE WHEN count(DISTINCT $1) > 1 AND bool_and($1 = 0 OR abs($1) BETWEEN 1e-6 AND 1e12)
     THEN sum(DISTINCT TRY_CAST($1::VARCHAR AS DECIMAL(38, 15)))::VARCHAR::DOUBLE / count(DISTINCT $1)
     ELSE avg(DISTINCT $1) END
