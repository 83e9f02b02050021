-- A whole number from 1900 to 2100.
CASE WHEN list_contains(range(1900, 2101), @whole_number($1)) THEN TRY_CAST($1 AS INTEGER) END
