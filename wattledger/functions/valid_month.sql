-- A whole number from 1 to 12.
CASE WHEN list_contains(range(1, 13), @whole_number($1)) THEN TRY_CAST($1 AS INTEGER) END
