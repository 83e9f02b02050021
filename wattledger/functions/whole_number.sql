-- A number without a fraction.
CASE WHEN @number($1) % 1 = 0 THEN TRY_CAST($1 AS BIGINT) END
