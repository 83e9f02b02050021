"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def prevent_inlining(expression: Column) -> Column:
    """Prevent Spark from inlining an expensive expression into downstream filters or lambdas.

    Inlining would re-evaluate the expression for every reference or array element. A generator such as
    ``explode`` acts as an optimiser barrier, even when it emits a single row.
    """
    return explode(array(expression))
